"""Parse match files into typed, nested rows and record violations of these validation rules.

- ``unreadable``: the body is not a single JSON object, or a declared field has the wrong type.
- ``missing_field``: a required field is absent or null.
- ``unknown_name``: a delivery references a name that is not in the file's own registry.
- ``repeated_ball_key``: both innings have the same team, or an innings has a duplicate over.

Innings after the second are super overs; only their types are checked. A target outside the second
innings is ignored, regardless of its type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scorebox.functions import typed_json
from scorebox.functions.numbers import coalesce_zero
from scorebox.sources.schemas import MATCH_DOCUMENT_SCHEMA

FILE_COLUMNS = ("file_id", "file_name", "received_at")
REGULATION_INNINGS = 2

_TEXT_OR_INT_FIELDS = ("season", "match_number")
_INVALID_DOCUMENT_MESSAGE = (
    "not one JSON object with the declared structure and number types"
)

_TARGET_SQL = "get(document.innings.target, 1)"
_TARGET_OVERS, _TARGET_RUNS = (
    f"variant_get({_TARGET_SQL}, '$.{name}')" for name in ("overs", "runs")
)

_MISTYPED_TARGET_SQL = f"""
    CASE WHEN schema_of_variant({_TARGET_SQL}) NOT RLIKE '^(OBJECT|VOID)' THEN 'innings[1].target'
         WHEN schema_of_variant({_TARGET_OVERS}) NOT RLIKE '^(BIGINT|DECIMAL|DOUBLE|VOID)'
         THEN 'innings[1].target.overs'
         WHEN schema_of_variant({_TARGET_RUNS})
              <> IF(TRY_CAST({_TARGET_RUNS} AS INT) IS NULL, 'VOID', 'BIGINT')
         THEN 'innings[1].target.runs'
    END
"""

_TYPED_TARGET_SQL = f"""
    named_struct('overs', TRY_CAST({_TARGET_OVERS} AS DOUBLE),
                 'runs', TRY_CAST({_TARGET_RUNS} AS INT))
"""

_MISSING_TARGET_SQL = """
    CASE WHEN array_size(played) < 2 THEN NULL
         WHEN target.overs IS NULL THEN 'innings[1].target.overs'
         WHEN target.runs IS NULL THEN 'innings[1].target.runs'
    END
"""

_DUPLICATE_KEY_SQL = """
    CASE WHEN get(played, 0).team = get(played, 1).team
         THEN concat('both innings are by ', get(played, 0).team)
         WHEN exists(
             transform(played, one -> array_compact(one.overs.`over`)),
             overs -> array_size(array_distinct(overs)) < array_size(overs))
         THEN 'an innings has the same over twice'
    END
"""

_VIOLATIONS_SQL = """
    filter(
        IF(unreadable IS NOT NULL,
           array(named_struct('rule', 'unreadable', 'detail', unreadable)),
           array(named_struct('rule', 'missing_field', 'detail', missing_field),
                 named_struct('rule', 'unknown_name', 'detail', unknown_name),
                 named_struct('rule', 'repeated_ball_key', 'detail', repeated_ball_key))),
        fault -> fault.detail IS NOT NULL)
"""


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse (file_id, file_name, received_at, body) rows into one row per ``*.json`` file.

    The output has the file metadata, match key, ``city``, ``dates``, ``outcome``, ``sheets`` (team
    to names), ``registry`` (name to id), ``innings``, their ``teams``, the chase's ``target``,
    ``readable`` and ``faults``, an array of (rule, detail). ``body`` is retained only for invalid
    files. No shuffle is required.
    """
    info_field, innings_field = StructType.fromDDL(MATCH_DOCUMENT_SCHEMA)
    match_files = files.where(F.col("file_name").endswith(".json"))
    validated = _with_violations(
        _with_typed_fields(match_files, info_field, innings_field),
        info_field,
        innings_field,
    )
    document = F.struct(
        "info.season",
        F.coalesce("info.event.match_number", "info.event.stage").alias("match_number"),
        "info.city",
        "info.dates",
        "info.outcome",
        typed_json.normalize_map_entries("info.players").alias("sheets"),
        "registry",
        "innings",
        F.col("innings.team").alias("teams"),
        "target",
        F.isnull("unreadable").alias("readable"),
        "faults",
        F.when(~is_valid(), F.col("body")).alias("body"),
    )
    # The generator blocks predicate pushdown; pushed-down filters would repeat the entire parse.
    return validated.select(*FILE_COLUMNS, F.inline(F.array(document)))


def is_valid() -> Column:
    """Return whether a parsed document has no violations."""
    return F.array_size("faults") == 0


def document_summary() -> Column:
    """Build a summary struct for a parsed document, valid or not, including super overs."""
    deliveries = F.array_compact(_all_deliveries(F.col("innings")))
    bat_runs = F.reduce(
        deliveries,
        F.lit(0).cast("long"),
        lambda acc, ball: acc + coalesce_zero(ball["runs"]["batter"]),
    )
    return F.struct(
        "season",
        coalesce_zero(F.array_size(F.array_compact("innings"))).alias("innings_count"),
        coalesce_zero(F.array_size(deliveries)).alias("delivery_count"),
        coalesce_zero(bat_runs).alias("bat_runs"),
        coalesce_zero(F.array_size(F.map_keys("registry"))).alias("registry_size"),
        F.try_element_at(F.map_keys("sheets"), F.lit(-1)).alias("last_sheet"),
    ).alias("outline")


def _with_typed_fields(
    files: DataFrame, info_field: StructField, innings_field: StructField
) -> DataFrame:
    """Add ``unreadable`` (an error detail or null) and, for readable files, ``info`` and ``innings``.

    The small header is always parsed with variants. The innings make up most of a file, so they
    are reparsed with variants only if a string in them may have been coerced from another type.
    """
    body = F.col("body")
    schema = (
        StructType()
        .add(info_field.name, typed_json.to_variant_schema(info_field.dataType))
        .add(innings_field)
    )
    needs_reparse = typed_json.may_be_mistyped("document.innings", innings_field)
    reparsed = typed_json.parse(
        body, typed_json.to_variant_schema(StructType([innings_field]))
    )
    parse_error = F.coalesce(
        F.when(F.isnull("document"), _INVALID_DOCUMENT_MESSAGE),
        typed_json.first_mistyped_path(
            "document.info", info_field, _TEXT_OR_INT_FIELDS
        ),
        typed_json.first_mistyped_path("get(reread.entries, 1).innings", innings_field),
        F.expr(_MISTYPED_TARGET_SQL),
    )
    document = F.when(F.isnull("unreadable"), F.col("document"))
    return (
        files.select(
            *FILE_COLUMNS, body, typed_json.parse(body, schema).alias("parsed")
        )
        .withColumn("document", typed_json.extract_single_object("parsed", body))
        .withColumn("reread", F.when(needs_reparse, reparsed))
        .withColumn("unreadable", parse_error)
        .select(
            *FILE_COLUMNS,
            body,
            "unreadable",
            document["info"].try_cast(info_field.dataType.toNullable()).alias("info"),
            F.transform(
                document["innings"], lambda innings: innings.dropFields("target")
            ).alias("innings"),
            F.expr(_TYPED_TARGET_SQL).alias("target"),
        )
    )


def _with_violations(
    documents: DataFrame, info_field: StructField, innings_field: StructField
) -> DataFrame:
    regulation_innings = F.slice("innings", 1, REGULATION_INNINGS)
    helper_columns = {
        "played": regulation_innings,
        "balls": _all_deliveries(regulation_innings),
        "registry": typed_json.normalize_map_entries("info.registry.people"),
    }
    detail_columns = {
        "missing_field": F.coalesce(
            typed_json.first_missing("info", info_field),
            typed_json.first_missing("played", innings_field),
            F.expr(_MISSING_TARGET_SQL),
        ),
        "unknown_name": F.array_min(
            F.array_except(_delivery_player_names(), F.map_keys("registry"))
        ),
        "repeated_ball_key": F.expr(_DUPLICATE_KEY_SQL),
    }
    return (
        documents.withColumns(helper_columns)
        .withColumns(detail_columns)
        .withColumn("faults", F.expr(_VIOLATIONS_SQL))
    )


def _delivery_player_names() -> Column:
    wickets = _flatten_non_null(F.col("balls.wickets"))
    return F.concat(
        "balls.batter",
        "balls.bowler",
        "balls.non_striker",
        wickets["player_out"],
        _flatten_non_null(wickets["fielders"])["name"],
    )


def _all_deliveries(innings: Column) -> Column:
    return _flatten_non_null(_flatten_non_null(innings["overs"])["deliveries"])


def _flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return F.flatten(F.array_compact(arrays))
