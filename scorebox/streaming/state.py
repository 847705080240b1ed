"""Stateful streaming operators that limit skew by reducing hot keys before the shuffle."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

Batches = Iterator[pd.DataFrame]
Reducer = Callable[[pd.DataFrame], pd.DataFrame]


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ID, however late duplicates arrive. Numeric columns must not contain nulls.

    Spark's ``dropDuplicates`` shuffles every duplicate to the task that holds the ID's state, so
    duplicates within each pandas batch are dropped first.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        return (batch.drop_duplicates(id_column) for batch in batches)

    return stream_df.mapInPandas(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def reduce_groups_with_state(
    stream_df: DataFrame, keys: Sequence[str], reducer: Reducer
) -> DataFrame:
    """Keep each group's reduced rows in state, and emit the whole group whenever it changes.

    ``reducer`` takes the rows of one or more groups and returns fewer rows with the same columns.
    Its result must not depend on how rows are split across calls, because it also runs map-side to
    reduce hot keys before the shuffle. Non-key columns must be non-null numbers or strings.

    Each output row holds one group: its keys and an array for every other column. The cost of a
    batch is proportional to the groups it touches. State never expires, so late messages are never
    dropped.
    """
    value_fields = [field for field in stream_df.schema if field.name not in keys]
    value_columns = [field.name for field in value_fields]
    state_schema = StructType(
        [StructField(f.name, ArrayType(f.dataType)) for f in value_fields]
    )
    output_schema = StructType(
        [*[stream_df.schema[key] for key in keys], *state_schema]
    )

    def reduce_batches(batches: Batches) -> Batches:
        return map(reducer, batches)

    def update_group_state(key: tuple, batches: Batches, state: GroupState) -> Batches:
        key_values = dict(zip(keys, key))
        old_state = tuple(state.get) if state.exists else None
        reduced_pdf = (
            pd.DataFrame({**key_values, **dict(zip(value_columns, old_state))})
            if old_state
            else None
        )
        for batch in batches:
            reduced_pdf = reducer(pd.concat([reduced_pdf, batch], ignore_index=True))
        new_state = tuple(reduced_pdf[name].tolist() for name in value_columns)
        if new_state != old_state:
            state.update(new_state)
            yield pd.DataFrame([(*key, *new_state)], columns=output_schema.names)

    return (
        stream_df.mapInPandas(reduce_batches, stream_df.schema)
        .groupBy(*keys)
        .applyInPandasWithState(
            update_group_state,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def explode_groups(groups_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the output of :func:`reduce_groups_with_state` back into individual rows."""
    array_columns = [name for name in groups_df.columns if name not in keys]
    return groups_df.select(*keys, F.inline(F.arrays_zip(*array_columns)))
