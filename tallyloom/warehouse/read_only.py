"""Validate that SQL statements are read-only by inspecting the logical plan from Spark's parser."""

from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import SparkSession

# Allowlist of logical plan nodes for metadata statements and query clauses. All other plan nodes are rejected.
ALLOWED_NODES = frozenset("""
    DescribeColumn DescribeFunction DescribeNamespace DescribeQueryCommand DescribeRelation DescribeRelationJsonCommand
    ExplainCommand ShowColumns ShowCreateTable ShowFunctions ShowNamespaces ShowNamespacesCommand ShowTableProperties
    ShowTables ShowViews CurrentNamespace$ UnresolvedFunctionName UnresolvedNamespace UnresolvedTableOrView

    Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LimitAll LocalLimit LocalRelation
    Offset OneRowRelation PipeOperator Pivot Project RepartitionByExpression ResolvedInlineTable Sample Sort
    SubqueryAlias Union Unpivot UnresolvedHaving UnresolvedHint UnresolvedInlineTable UnresolvedRelation
    UnresolvedSubqueryColumnAliases UnresolvedTableValuedFunction UnresolvedTVFAliases UnresolvedWith
    WithWindowDefinition
    """.split())
# Reflection functions can call any Java method, and IDENTIFIER(...) names are only resolved at runtime.
REFLECTION_FUNCTIONS = frozenset({"java_method", "reflect", "try_reflect"})
DYNAMIC_IDENTIFIER_NODE = "ExpressionWithUnresolvedIdentifier"
TABLE_NODES = ("UnresolvedRelation", "UnresolvedTableOrView")


def prepare_read_only_statement(
    spark: SparkSession, statement: str, qualified_names: Mapping[str, str]
) -> str:
    """Validate the statement without executing it, and return it with table names mapped to ``qualified_names``.

    Raises:
        ValueError: If the statement is empty, cannot be parsed, or contains anything that could write data,
            change configuration, or run a script or Java method.
    """
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    except ParseException as error:
        raise ValueError(f"expected a single read-only statement: {error}") from error
    plan_class = _load_java_class(
        spark, "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan"
    )
    replacements = set()
    for node_type, node, cte_names in _walk_plan(spark, plan):
        if node_type == DYNAMIC_IDENTIFIER_NODE or (
            node_type not in ALLOWED_NODES and plan_class.isInstance(node)
        ):
            raise ValueError(f"only read-only statements are allowed, not {node_type}")
        if (
            node_type == "UnresolvedFunction"
            and node.nameParts().last().lower() in REFLECTION_FUNCTIONS
        ):
            raise ValueError(
                f"only read-only statements are allowed, not {node.nameParts().last()}"
            )
        if node_type in TABLE_NODES:
            table_name = node.multipartIdentifier().mkString(".").lower()
            origin = node.origin()
            if table_name in qualified_names and table_name not in cte_names:
                replacements.add(
                    (
                        origin.startIndex().get(),
                        origin.stopIndex().get() + 1,
                        qualified_names[table_name],
                    )
                )
    for start, end, qualified_name in sorted(replacements, reverse=True):
        statement = f"{statement[:start]} {qualified_name} {statement[end:]}"
    return statement


def _walk_plan(
    spark: SparkSession, plan: JavaObject
) -> Iterator[tuple[str, JavaObject, frozenset[str]]]:
    """Yield ``(class name, node, CTE names in scope)`` for every node in the plan, including subqueries."""
    iterable_cls, product_cls = (
        _load_java_class(spark, name)
        for name in ("scala.collection.Iterable", "scala.Product")
    )
    stack = [(plan, frozenset())]
    while stack:
        node, cte_names = stack.pop()
        node_type = node.getClass().getSimpleName()
        yield node_type, node, cte_names
        if node_type == "UnresolvedWith":
            for cte in _iter_java_objects(node.cteRelations().iterator()):
                extended_cte_names = cte_names | {cte._1().lower()}
                stack.append(
                    (
                        cte._2(),
                        extended_cte_names if node.allowRecursion() else cte_names,
                    )
                )
                cte_names = extended_cte_names
            stack.append((node.child(), cte_names))
        elif iterable_cls.isInstance(node):
            stack += [
                (child, cte_names) for child in _iter_java_objects(node.iterator())
            ]
        elif product_cls.isInstance(node) and node_type not in (
            "Literal",
            "UnresolvedAttribute",
        ):
            stack += [
                (child, cte_names)
                for child in _iter_java_objects(node.productIterator())
            ]


def _iter_java_objects(iterator: JavaObject) -> Iterator[JavaObject]:
    while iterator.hasNext():
        if isinstance(item := iterator.next(), JavaObject):
            yield item


def _load_java_class(spark: SparkSession, class_name: str) -> JavaObject:
    return spark._jvm.java.lang.Class.forName(class_name)
