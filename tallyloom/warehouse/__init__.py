"""Layered warehouse of seventeen models in seven namespaces, with refresh jobs, data tests and ad-hoc SQL."""
