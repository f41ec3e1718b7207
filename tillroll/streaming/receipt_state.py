"""Per-receipt streaming state, which allows a receipt's scans to arrive out of order and across batches.

A stateful Python operator has over a millisecond of overhead per group, far more than processing a receipt's
few scans costs. Receipts are therefore hashed into shared state rows, so a batch of any size has at most
``STATE_ROWS`` groups. Only state rows with a receipt in the batch are read. Scans are pre-aggregated map-side,
so even a very large receipt is shuffled as a few rows, and its state grows with its labels, not its scans.
"""

from __future__ import annotations

import json
import sys
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    posexplode_outer,
    struct,
    timestamp_add,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tillroll.functions.receipts import start_of_period
from tillroll.operators.catalogue import get_product_label_sets, get_product_labels

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SESSION_GAP_MINUTES = 10

# Each update rewrites a whole state row, so allow one row per few thousand receipts over the stream's lifetime.
STATE_ROWS = 2**16

# Times are wall-clock microseconds, because timestamps from a faulty clock can be out of bounds for pandas.
_BASKET_SCHEMA = "first bigint, last bigint, line_count bigint, items array<string>"
_PARTIAL_BASKET_COLUMNS = ["shop", "receipt_id", "first", "last", "line_count", "items"]
_STRICT_PARSE_OPTIONS = {"mode": "FAILFAST"}

# Takes a receipt's state (initially None) and a chunk of its input rows; returns the new state.
StateUpdateFn = Callable[[list | None, list[list]], list]

# Takes a receipt's key and its state before and after a batch that changed it; returns the rows to emit.
ChangeEmitFn = Callable[[tuple, list | None, list], list[tuple]]


def _apply_with_receipt_state(
    pieces: DataFrame,
    key: Sequence[str],
    update_fn: StateUpdateFn,
    emit_fn: ChangeEmitFn,
    schema: str,
    mode: str,
    state_rows: int,
) -> DataFrame:
    """Update each receipt's state with ``update_fn`` and emit the changes as ``schema`` rows with ``emit_fn``.

    Spark converts each column to pandas once per group, so rows are passed to and from Python as one JSON column.
    """
    output_schema = StructType.fromDDL(schema)
    output_columns = pd.Index(["row"])
    field_names = output_schema.names
    key_length = len(key)

    def process_group(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_entries = (
            json.loads(zlib.decompress(state.get[0])) if state.exists else []
        )
        before = {
            tuple(receipt_key): receipt_state
            for receipt_key, receipt_state in stored_entries
        }
        after = {}
        for pdf in pdfs:
            rows_by_receipt = defaultdict(list)
            for row in json.loads(b"[" + b",".join(pdf["row"].to_numpy()) + b"]"):
                values = [*row.values()]
                rows_by_receipt[tuple(values[:key_length])].append(values[key_length:])
            for receipt_key, rows in rows_by_receipt.items():
                after[receipt_key] = update_fn(
                    after.get(receipt_key, before.get(receipt_key)), rows
                )
        if changed := {
            k: new_state for k, new_state in after.items() if new_state != before.get(k)
        }:
            state.update(
                (zlib.compress(json.dumps([*(before | changed).items()]).encode(), 1),)
            )
            rows = (
                row
                for k, new_state in changed.items()
                for row in emit_fn(k, before.get(k), new_state)
            )
            json_rows = np.array(
                [json.dumps(dict(zip(field_names, row))).encode() for row in rows],
                object,
            )
            yield pd.DataFrame(json_rows[:, None], columns=output_columns, dtype=object)

    row_struct = struct(*key, *(name for name in pieces.columns if name not in key))
    serialized_df = pieces.select(
        pmod(xxhash64(*key), lit(state_rows)).alias("state_row"),
        to_json(row_struct, {"ignoreNullFields": "false"}).cast("binary").alias("row"),
    )
    output_df = serialized_df.groupBy("state_row").applyInPandasWithState(
        process_group,
        "row binary",
        "receipts binary",
        mode,
        GroupStateTimeout.NoTimeout,
    )
    return output_df.select(
        inline(
            array(
                from_json(
                    col("row").cast("string"), output_schema, _STRICT_PARSE_OPTIONS
                )
            )
        )
    )


def _aggregate_scans_by_window(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each receipt's scans by ten-minute tumbling window.

    Scans in the same window always belong to the same basket, regardless of what arrives later.
    """
    aggregations = [
        ("time", "min"),
        ("time", "max"),
        ("lines", "sum"),
        ("label", "distinct"),
    ]
    for batch in batches:
        scans = pa.table(batch).append_column("time", batch["sold_at"].cast(pa.int64()))
        partial_baskets = scans.group_by(
            ["shop", "receipt_id", "period"], use_threads=False
        ).aggregate(aggregations)
        yield from partial_baskets.drop_columns("period").rename_columns(
            _PARTIAL_BASKET_COLUMNS
        ).to_batches()


def _merge_baskets(known: list | None, pieces: list[list]) -> list:
    baskets: list[list] = []
    for start, end, line_count, items in sorted(
        [*(known or ()), *pieces], key=lambda basket: basket[0]
    ):
        if baskets and start - baskets[-1][1] <= SESSION_GAP_MINUTES * 60_000_000:
            start, prev_end, prev_line_count, prev_items = baskets.pop()
            end = max(end, prev_end)
            line_count = line_count + prev_line_count
            items = {*items, *prev_items}
        baskets.append([start, end, line_count, sorted(items)])
    return baskets


def _diff_baskets(key: tuple, before: list | None, after: list) -> list[tuple]:
    previous_by_start = {basket[0]: basket for basket in before or ()}
    upserts = [
        (*key, *basket, False)
        for basket in after
        if previous_by_start.pop(basket[0], None) != basket
    ]
    return upserts + [(*key, *basket, True) for basket in previous_by_start.values()]


def sessionize_baskets(
    scans_df: DataFrame, catalogue_df: DataFrame, state_rows: int = STATE_ROWS
) -> DataFrame:
    """Sessionize deduplicated scans with a ten-minute inactivity gap and emit new or updated baskets.

    A basket is keyed by ``shop``, ``receipt_id`` and ``first_sold_at``. An out-of-order scan may move its
    start time or merge it with another basket; the obsolete key is emitted as a ``merged_away`` tombstone.
    """
    valid_df = scans_df.dropna(subset=["shop", "receipt_id", "sold_at"])
    labelled_df = valid_df.join(
        get_product_label_sets(catalogue_df), "product_id"
    ).select(
        "shop",
        "receipt_id",
        "sold_at",
        posexplode_outer("labels").alias("place", "label"),
    )
    line_increment = (coalesce("place", lit(0)) == 0).cast("bigint")
    windowed_df = labelled_df.withColumns(
        {
            "lines": line_increment,
            "period": start_of_period("sold_at", SESSION_GAP_MINUTES),
        }
    )
    schema = f"shop string, receipt_id string, {_BASKET_SCHEMA}"
    changes_df = _apply_with_receipt_state(
        windowed_df.mapInArrow(_aggregate_scans_by_window, schema),
        ["shop", "receipt_id"],
        _merge_baskets,
        _diff_baskets,
        schema=f"{schema}, merged_away boolean",
        mode="update",
        state_rows=state_rows,
    )
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    timestamp_columns = {
        f"{bound}_sold_at": timestamp_add("MICROSECOND", bound, epoch)
        for bound in ("first", "last")
    }
    return changes_df.withColumns(timestamp_columns).drop("first", "last")


def _aggregate_labels_by_receipt(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = (
            pa.table(batch)
            .group_by("receipt_id", use_threads=False)
            .aggregate([("label", "distinct")])
        )
        yield from labels.rename_columns(["receipt_id", "labels"]).to_batches()


def _merge_labels(known: list | None, rows: list[list]) -> list:
    return [
        *dict.fromkeys(
            [*(known or ()), *(label for (labels,) in rows for label in labels)]
        )
    ]


def _diff_labels(_: tuple, before: list | None, after: list) -> list[tuple]:
    return [(before is None, after, after[len(before or ()) :])]


def track_basket_additions(
    scans_df: DataFrame, catalogue_df: DataFrame, state_rows: int = STATE_ROWS
) -> DataFrame:
    """Emit a row when a receipt ``is_new`` or gains labels, with all its ``items`` and the newly ``added`` ones.

    Baskets are sets, so duplicate scans have no effect.
    """
    labelled_df = scans_df.dropna(subset="receipt_id").join(
        get_product_labels(catalogue_df), "product_id"
    )
    schema = "receipt_id string, labels array<string>"
    return _apply_with_receipt_state(
        labelled_df.select("receipt_id", "label").mapInArrow(
            _aggregate_labels_by_receipt, schema
        ),
        ["receipt_id"],
        _merge_labels,
        _diff_labels,
        schema="is_new boolean, items array<string>, added array<string>",
        mode="append",
        state_rows=state_rows,
    )
