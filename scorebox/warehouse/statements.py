"""Parse a SQL statement with Spark's parser and expose the components of its logical plan."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.warehouse.definitions import ColumnDefinition

Parameters = dict[str, Any] | list[Any] | None

_LOGICAL_PLAN_PACKAGE = "org.apache.spark.sql.catalyst.plans.logical"
_NON_QUERY_PLANS = ("Command", "ParsedStatement", "CompoundBody", "InsertIntoDir")
_NAMED_TARGETS = ("Identifier", "Table", "View", "TableOrView")


def scala_seq_to_list(sequence: JavaObject) -> list:
    """Convert a Scala Seq to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]


def unwrap_scala_option(option: JavaObject) -> Any:
    """Return the value of a Scala Option, or None if it is empty."""
    return option.get() if option.isDefined() else None


@dataclass(frozen=True)
class Statement:
    """An unresolved plan with bound parameters. ``plan`` excludes any leading WITH clause."""

    spark: SparkSession
    plan: JavaObject
    _with_clause: JavaObject | None

    @classmethod
    def of(
        cls, spark: SparkSession, sql_text: str, parameters: Parameters = None
    ) -> Statement:
        """Parse SQL text, raising Spark's parse error unless it is a single valid statement."""
        parser = spark._jsparkSession.sessionState().sqlParser()
        if parameters:
            plan = parser.parsePlanWithParameters(
                sql_text, _build_parameter_context(spark, parameters)
            )
        else:
            plan = parser.parsePlan(sql_text)
        if plan.nodeName() == "UnresolvedWith":
            return cls(spark, _unwrap_identifier_clause(spark, plan.child()), plan)
        return cls(spark, _unwrap_identifier_clause(spark, plan), None)

    @property
    def kind(self) -> str:
        """The statement type, given by the name of the plan's root node."""
        return self.plan.nodeName()

    @property
    def is_query(self) -> bool:
        """Whether the statement is a read-only query.

        Child plans are checked too, because a multi-table INSERT parses as a union.
        """
        gateway = self.spark.sparkContext._gateway
        plans = [
            self.plan,
            *[
                _unwrap_identifier_clause(self.spark, child)
                for child in scala_seq_to_list(self.plan.children())
            ],
        ]
        return "ExecuteImmediate" not in self.kind and not any(
            is_instance_of(gateway, plan, f"{_LOGICAL_PLAN_PACKAGE}.{class_name}")
            for plan in plans
            for class_name in _NON_QUERY_PLANS
        )

    @property
    def target(self) -> list[str]:
        """The target's lowercase multipart identifier, or an empty list if it cannot be determined."""
        node = self._target_node()
        if self.alias:
            node = _unwrap_identifier_clause(self.spark, node.child())
        if node and node.nodeName() == "UnresolvedRelation":
            return [
                part.lower() for part in scala_seq_to_list(node.multipartIdentifier())
            ]
        if node and node.nodeName().removeprefix("Unresolved") in _NAMED_TARGETS:
            is_unresolved_identifier = node.nodeName() == "UnresolvedIdentifier"
            name_parts = (
                node.nameParts()
                if is_unresolved_identifier
                else node.multipartIdentifier()
            )
            return [part.lower() for part in scala_seq_to_list(name_parts)]
        return []

    @property
    def alias(self) -> str | None:
        """The target table's alias in an UPDATE, DELETE or MERGE, if any."""
        node = self._target_node()
        return node.alias() if node and node.nodeName() == "SubqueryAlias" else None

    @property
    def source_name(self) -> str | None:
        """The alias or table name of a MERGE source, if any."""
        node = _unwrap_identifier_clause(self.spark, self.plan.sourceTable())
        if node.nodeName() == "UnresolvedRelation":
            return node.multipartIdentifier().last()
        return node.alias() if node.nodeName() == "SubqueryAlias" else None

    def column(self, expression: JavaObject) -> Column:
        """Wrap a Catalyst expression in a Column."""
        return Column(self._sql.classic.ExpressionUtils.column(expression))

    def rows(self, query_plan: JavaObject) -> DataFrame:
        """Resolve a query plan against the session's current database and return a DataFrame."""
        java_df = self._sql.classic.Dataset.ofRows(
            self.spark._jsparkSession, query_plan
        )
        return DataFrame(java_df, self.spark)

    def named_queries(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and DataFrame of each CTE in the WITH clause."""
        for cte in (
            scala_seq_to_list(self._with_clause.cteRelations())
            if self._with_clause
            else []
        ):
            yield cte._1(), self.rows(self._after_with(self._relation([cte._1()])))

    def inserted_rows(self, placeholder_table: str) -> DataFrame:
        """Return the rows this INSERT would write to ``placeholder_table``, without executing it.

        That table's defaults, casts and checks are applied.
        """
        plan = self.plan
        retargeted_plan = plan.copy(
            self._relation(placeholder_table.split(".")),
            plan.partitionSpec(),
            plan.userSpecifiedCols(),
            plan.query(),
            False,
            plan.ifPartitionNotExists(),
            plan.byName(),
        )
        session_state = self.spark._jsparkSession.sessionState()
        skip_mode = self._sql.execution.CommandExecutionMode.SKIP()
        analyzed_plan = session_state.executePlan(
            self._after_with(retargeted_plan), skip_mode
        ).analyzed()
        return self.rows(analyzed_plan.query()).toDF(
            *scala_seq_to_list(analyzed_plan.outputColumnNames())
        )

    @property
    def _sql(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql

    def _target_node(self) -> JavaObject | None:
        if self.kind == "InsertIntoStatement":
            return _unwrap_identifier_clause(self.spark, self.plan.table())
        if self.kind == "AddCheckConstraint":
            return _unwrap_identifier_clause(self.spark, self.plan.child().child())
        first_child = unwrap_scala_option(self.plan.children().headOption())
        return first_child and _unwrap_identifier_clause(self.spark, first_child)

    def _after_with(self, plan: JavaObject) -> JavaObject:
        return (
            self._with_clause.withNewChildInternal(plan) if self._with_clause else plan
        )

    def _relation(self, name_parts: list[str]) -> JavaObject:
        identifier = self.spark._jvm.PythonUtils.toSeq(name_parts)
        empty_options = self._sql.util.CaseInsensitiveStringMap.empty()
        return self._sql.catalyst.analysis.UnresolvedRelation(
            identifier, empty_options, False
        )


def has_repeatable_subquery(df: DataFrame) -> bool:
    """Return whether the plan contains a subquery, is deterministic and has no window functions."""
    plan = df._jdf.queryExecution().analyzed()
    window_pattern = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.WINDOW()
    )
    is_repeatable = plan.deterministic() and not plan.containsPattern(window_pattern)
    return is_repeatable and plan.subqueriesAll().nonEmpty()


def extract_equi_join_keys(
    condition: JavaObject, left_alias: str, right_alias: str
) -> dict[str, str]:
    """Return a condition's equi-join keys as a mapping from left to right column names.

    Only direct equalities between qualified columns, optionally combined with AND, are recognized.
    """
    node_name = condition.nodeName()
    operands = scala_seq_to_list(condition.children())
    if node_name == "And":
        return extract_equi_join_keys(
            operands[0], left_alias, right_alias
        ) | extract_equi_join_keys(operands[1], left_alias, right_alias)
    identifiers = [
        scala_seq_to_list(operand.nameParts())
        for operand in operands
        if operand.nodeName() == "UnresolvedAttribute"
    ]
    column_by_table = {
        parts[0].lower(): parts[1] for parts in identifiers if len(parts) == 2
    }
    references_both_tables = len(column_by_table) == 2 and column_by_table.keys() == {
        left_alias.lower(),
        right_alias.lower(),
    }
    if node_name in ("EqualTo", "EqualNullSafe") and references_both_tables:
        return {
            column_by_table[left_alias.lower()]: column_by_table[right_alias.lower()]
        }
    return {}


def parse_column_definition(
    name: str, column_node: JavaObject, default: JavaObject
) -> ColumnDefinition:
    """Build a ColumnDefinition from a parsed CREATE TABLE or ADD COLUMNS column."""
    return ColumnDefinition(
        name,
        column_node.dataType().sql(),
        required=not column_node.nullable(),
        default=default.get().originalSQL() if default.isDefined() else None,
        comment=unwrap_scala_option(column_node.comment()),
    )


def _fold_to_literal(spark: SparkSession, value: Any) -> JavaObject:
    """Constant-fold a Python value or constant Column into a Catalyst literal."""
    literal_df = spark.range(1).select(F.lit(value).alias("value"))
    return literal_df._jdf.queryExecution().optimizedPlan().projectList().head().child()


def _unwrap_identifier_clause(spark: SparkSession, plan: JavaObject) -> JavaObject:
    """Evaluate an IDENTIFIER clause and build the plan it wraps. Return other plans unchanged."""
    if plan.nodeName() != "PlanWithUnresolvedIdentifier":
        return plan
    expression_utils = spark._jvm.org.apache.spark.sql.classic.ExpressionUtils
    identifier = (
        _fold_to_literal(spark, Column(expression_utils.column(plan.identifierExpr())))
        .value()
        .toString()
    )
    name_parts = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parseMultipartIdentifier(identifier)
    )
    return plan.planBuilder().apply(name_parts, plan.children())


def _build_parameter_context(spark: SparkSession, parameters: Parameters) -> JavaObject:
    to_literal = partial(_fold_to_literal, spark)
    parser_package = spark._jvm.org.apache.spark.sql.catalyst.parser
    python_utils = spark._jvm.PythonUtils
    if isinstance(parameters, dict):
        literals = {name: to_literal(value) for name, value in parameters.items()}
        return parser_package.NamedParameterContext(python_utils.toScalaMap(literals))
    return parser_package.PositionalParameterContext(
        python_utils.toSeq(list(map(to_literal, parameters)))
    )
