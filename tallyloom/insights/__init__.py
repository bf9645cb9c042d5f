"""Audits and exploratory analysis of the order data: suspicious orders, samples, bundles and estimates."""
