"""Validate that caller-supplied SQL is a single read-only query on the published tables.

Spark's own parser parses the text as a query, which rules out commands and multiple statements. Every field
of every parsed node is then checked, not just its children, so no clause can hide a table reference or function
call. As a second line of defence, the analyzed plan may only read from the published views.
"""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import PUBLISHED

# Spark SQL features that execute arbitrary code or resolve a function dynamically.
BLOCKED_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
BLOCKED_CLAUSES = {
    "ScriptTransformation": "TRANSFORM",
    "ExpressionWithUnresolvedIdentifier": "IDENTIFIER",
    "PlanWithUnresolvedIdentifier": "IDENTIFIER",
    "CallMethodViaReflection": "Reflection",
}

# The only leaf nodes allowed besides tables: VALUES, SELECT without FROM, and CTE references.
CONSTANT_SOURCES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "UnresolvedInlineTable",
}
CTE_REFERENCES = {"CTERelationRef", "UnionLoopRef"}
QUALIFIER_PATTERN = re.compile(r"(?:\w+|`[^`]*`)\s*\.")


class InvalidQuery(ValueError):
    """Raised when the SQL is not a single read-only query on the published tables."""


def validate_query(spark: SparkSession, sql: str, schema: str) -> DataFrame:
    """Return a lazy DataFrame for `sql`, or raise `InvalidQuery`. Table names may be qualified with `schema`."""
    query = sql.rstrip("; \t\r\n")
    if "${" in query:
        raise InvalidQuery("Variables are not allowed")
    validator = _PlanValidator(spark, schema.lower())
    validator.parsed(_parse(spark, query), frozenset())
    if validator.qualifiers:
        # Temp views do not belong to a schema, so strip the qualifiers and revalidate the rewritten query.
        for start in sorted(validator.qualifiers, reverse=True):
            query = query[:start] + QUALIFIER_PATTERN.sub(" ", query[start:], count=1)
        _PlanValidator(spark, None).parsed(_parse(spark, query), frozenset())
    result = spark.sql(query)
    validator.analyzed(result._jdf.queryExecution().analyzed())
    return result


def _parse(spark: SparkSession, query: str) -> JavaObject:
    try:
        return spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except ParseException as error:
        reason = str(error).strip().partition("\n")[0]
        raise InvalidQuery(f"Expected one read-only query. {reason}") from None


def _iter_java(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()


class _PlanValidator:
    """Validates Catalyst plans and records the text offsets of the allowed schema qualifier in `qualifiers`."""

    def __init__(self, spark: SparkSession, schema: str | None):
        self.spark = spark
        self.schema = schema
        self.qualifiers = set()
        catalyst = "org.apache.spark.sql.catalyst"
        class_names = (
            "scala.collection.Iterable",
            "scala.Product",
            f"{catalyst}.plans.logical.LogicalPlan",
        )
        self.collection, self.record, self.plan = map(
            spark._jvm.java.lang.Class.forName, class_names
        )

    def _contents(self, node: JavaObject) -> list[JavaObject]:
        if self.collection.isInstance(node):
            values = _iter_java(node.iterator())
        else:
            values = (
                _iter_java(node.productIterator())
                if self.record.isInstance(node)
                else ()
            )
        return [value for value in values if isinstance(value, JavaObject)]

    def _kind(self, node: JavaObject, allowed_leaves: set[str]) -> str:
        node_type = node.getClass().getSimpleName()
        if node_type in BLOCKED_CLAUSES:
            raise InvalidQuery(f"{BLOCKED_CLAUSES[node_type]} is not allowed")
        if (
            node_type not in allowed_leaves
            and self.plan.isInstance(node)
            and node.children().isEmpty()
        ):
            raise InvalidQuery(
                "Rows may only come from the published tables, named plainly"
            )
        return node_type

    def parsed(self, node: JavaObject, cte_names: frozenset[str]) -> None:
        """Recursively validate a parsed node, given the `cte_names` in scope."""
        node_type = self._kind(node, CONSTANT_SOURCES | {"UnresolvedRelation"})
        if node_type == "UnresolvedRelation":
            self._table(node, cte_names)
        elif node_type == "UnresolvedAttribute":
            self._column(node, list(_iter_java(node.nameParts().iterator()))[:-1])
        elif node_type == "UnresolvedStar" and node.target().isDefined():
            self._column(node, list(_iter_java(node.target().get().iterator())))
        elif node_type == "UnresolvedWith":
            # A CTE is only in scope after its definition; before that, its name would resolve to a stored table.
            for cte in _iter_java(node.cteRelations().iterator()):
                extended_names = cte_names | {cte._1().lower()}
                self.parsed(
                    cte._2(), extended_names if node.allowRecursion() else cte_names
                )
                cte_names = extended_names
            self.parsed(node.child(), cte_names)
        elif node_type != "Literal":
            if node_type == "UnresolvedFunction":
                self._function(
                    [part.lower() for part in _iter_java(node.nameParts().iterator())]
                )
            for value in self._contents(node):
                self.parsed(value, cte_names)

    def _table(self, relation: JavaObject, cte_names: frozenset[str]) -> None:
        *qualifier, table = (
            part.lower()
            for part in _iter_java(relation.multipartIdentifier().iterator())
        )
        if qualifier == [self.schema] and table in PUBLISHED:
            if table in cte_names:
                raise InvalidQuery(
                    f"A WITH clause hides {relation.name()}; give it another name"
                )
            self.qualifiers.add(relation.origin().startIndex().get())
        elif qualifier or table not in cte_names.union(PUBLISHED):
            raise InvalidQuery(
                f"{relation.name()} is not one of the published tables: {', '.join(PUBLISHED)}"
            )

    def _column(self, column: JavaObject, qualifier: list[str]) -> None:
        if (
            len(qualifier) > 1
            and qualifier[0].lower() == self.schema
            and qualifier[1].lower() in PUBLISHED
        ):
            self.qualifiers.add(column.origin().startIndex().get())

    def _function(self, name_parts: list[str]) -> None:
        """Reject reflection and persistent catalog functions, which could read any table. Unknown names fail later."""
        identifier = self.spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(
            name_parts[0]
        )
        catalog = self.spark._jsparkSession.sessionState().catalog()
        is_persistent = not catalog.isBuiltinFunction(
            identifier
        ) and catalog.isPersistentFunction(identifier)
        if len(name_parts) > 1 or name_parts[0] in BLOCKED_FUNCTIONS or is_persistent:
            raise InvalidQuery(f"The function {'.'.join(name_parts)} is not allowed")

    def analyzed(self, node: JavaObject) -> None:
        """Recursively validate an analyzed node and its subqueries, stopping at the published views."""
        node_type = self._kind(node, CONSTANT_SOURCES | CTE_REFERENCES)
        if node_type == "View":
            if (
                not node.isTempView()
                or node.desc().identifier().table() not in PUBLISHED
            ):
                raise InvalidQuery(
                    f"{node.desc().identifier().table()} is not one of the published tables"
                )
        elif node_type not in ("AttributeReference", "Literal"):
            for value in self._contents(node):
                self.analyzed(value)
