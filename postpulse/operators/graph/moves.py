"""One Louvain local-moving sweep: find the group with the highest modularity gain for each node.

Each edge gives its node a candidate move to the neighbour's group. Edges and candidates are shuffled as
serialized Arrow batches, one message per destination block, which is far cheaper than a row-level shuffle and sort.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from postpulse.operators.joins import (
    detect_hot_keys,
    estimate_input_bytes,
    get_shuffle_partitions,
)

# A node changes group only if the gain exceeds this threshold.
_MIN_GAIN = 1e-9
# Minimum and maximum block size, in bytes of stored edges and nodes.
_BYTES_WORTH_A_BLOCK = 512 << 10
_BYTES_PER_BLOCK = 2 << 20
_MESSAGE_SCHEMA = "block long, parcel binary"
_MOVE_SCHEMA = (
    "node long, strength long, home long, surplus double, best long, gain double"
)


class AdjacencyBlocks:
    """Context manager that caches a graph's edges, partitioned into blocks by neighbour (`other`).

    `edges` is `node, other, weight, strength`, with every edge in both directions. Each of the `nodes` also gets a
    zero-weight self-loop, which makes its current group a candidate. A hub's edges are spread across all blocks.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame):
        self._hubs = detect_hot_keys(edges, ["other"])
        edges = edges.unionByName(
            nodes.selectExpr("node", "node AS other", "0L AS weight", "strength")
        )
        input_bytes = estimate_input_bytes(edges)
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        self._blocks = 1 + max(
            input_bytes // _BYTES_PER_BLOCK,
            min(input_bytes // _BYTES_WORTH_A_BLOCK, parallelism),
        )
        self._tasks = min(self._blocks, max(parallelism, get_shuffle_partitions(edges)))
        block = (
            when(self._is_hub("other"), col("node")).otherwise(col("other"))
            % self._blocks
        )
        edges = edges.withColumns({"block": block, "of_hub": self._is_hub("node")})
        self._links = self._dealt(
            self._dealt(edges)
            .groupBy("block")
            .applyInArrow(_serialize_links, _MESSAGE_SCHEMA)
        )

    def __enter__(self) -> AdjacencyBlocks:
        # Later query plans can rely on the cache's partitioning only after it is materialized.
        self._links.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._links.unpersist()

    def candidates(
        self, assignments: DataFrame, is_active: Column, null_model_scale: float
    ) -> DataFrame:
        """Return each node's best move as `node, strength, group, gain, surplus`. Hubs get one per block, with `gain` set.

        `assignments` is `node, group, mass`. Inactive nodes keep their group. `surplus` is a node's edge weight into
        its current group minus the expected `null_model_scale * strength * mass`, and is set on one row per node.
        """
        hub_blocks = when(self._is_hub("node"), sequence(lit(0), lit(self._blocks - 1)))
        block = explode(hub_blocks.otherwise(array(col("node") % self._blocks)))
        node_groups = assignments.select(
            "node",
            "group",
            "mass",
            xxhash64("group").alias("lot"),
            block.alias("block"),
        )
        cogrouped = self._links.groupBy("block").cogroup(
            self._dealt(node_groups).groupBy("block")
        )
        num_blocks = self._blocks
        candidate_moves = cogrouped.applyInArrow(
            lambda messages, neighbours: _build_candidate_moves(
                messages, neighbours, num_blocks
            ),
            _MESSAGE_SCHEMA,
        )
        best_moves = (
            self._dealt(candidate_moves)
            .groupBy("block")
            .applyInArrow(
                lambda rows: _select_best_moves(rows, null_model_scale), _MOVE_SCHEMA
            )
        )
        group = when(is_active, col("best")).otherwise(col("home"))
        gain = when(self._is_hub("node"), col("gain")).alias("gain")
        return best_moves.select(
            "node", "strength", group.alias("group"), gain, "surplus"
        ).dropna(subset="group")

    def grouping(self, candidates: DataFrame) -> DataFrame:
        """Reduce materialized `candidates` to one `node, strength, group` row per node. Only hubs have several."""
        if self._hubs:
            best_group = max_by("group", struct("gain", xxhash64("group")))
            hub_assignments = (
                candidates.where("gain IS NOT NULL")
                .groupBy("node")
                .agg(best_group)
                .collect()
            )
            group_by_hub = create_map(
                *(lit(value).cast("long") for row in hub_assignments for value in row)
            )
            candidates = candidates.where(
                col("gain").isNull() | (col("group") == group_by_hub[col("node")])
            )
        return candidates.select("node", "strength", "group")

    def _is_hub(self, node: str) -> Column:
        return xxhash64(node).isin(self._hubs)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._tasks, "block")


def _serialize_links(block: pa.Table) -> pa.Table:
    edges = _to_numpy_columns(block.sort_by("other"))
    return _serialize_by_block(edges.pop("block"), edges)


def _build_candidate_moves(
    messages: pa.Table, neighbours: pa.Table, num_blocks: int
) -> pa.Table:
    """Join a block's edges to their neighbours' groups, routing all rows for a (node, group) pair to the same block."""
    if not len(messages):
        return messages
    edges = _deserialize_messages(messages)
    neighbour_cols = _to_numpy_columns(neighbours.sort_by("node"))
    neighbour_idx = neighbour_cols["node"].searchsorted(edges["other"])
    candidates = {name: edges[name] for name in ("node", "strength", "weight")}
    candidates |= {
        name: neighbour_cols[name][neighbour_idx] for name in ("group", "mass", "lot")
    }
    candidates["own"] = edges["node"] == edges["other"]
    return _serialize_by_block(
        np.where(edges["of_hub"], candidates["group"], candidates["node"]) % num_blocks,
        candidates,
    )


def _select_best_moves(messages: pa.Table, null_model_scale: float) -> pa.Table:
    """Return each node's `best` group and, if present, its current one (`home`). The higher hash (`lot`) breaks ties."""
    candidates = _deserialize_messages(messages)
    node_rank, group_rank = (
        np.unique(candidates[name], return_inverse=True)[1] for name in ("node", "lot")
    )
    pair_keys = node_rank * len(group_rank) + group_rank
    order = np.argsort(pair_keys)
    pair_starts = _run_starts(pair_keys[order])
    node, strength, group, group_strength = (
        candidates[name][order[pair_starts]].astype(np.int64)
        for name in ("node", "strength", "group", "mass")
    )
    is_current = np.logical_or.reduceat(candidates["own"][order], pair_starts)
    scaled_strength = strength * null_model_scale
    surplus = (
        np.add.reduceat(candidates["weight"][order], pair_starts, dtype=np.int64)
        - scaled_strength * group_strength
    )
    # A node's own strength is included in its current group's total and must not penalize staying in that group.
    gain = surplus + is_current * (scaled_strength * strength + _MIN_GAIN)
    node_starts = _run_starts(node)
    indices = np.arange(len(node))
    is_best = gain == np.repeat(
        np.maximum.reduceat(gain, node_starts), np.diff(node_starts, append=len(node))
    )
    best_idx, current_idx = (
        np.maximum.reduceat(np.where(mask, indices, -1), node_starts)
        for mask in (is_best, is_current)
    )
    current_cols = {
        "home": pa.array(group[current_idx], mask=current_idx < 0),
        "surplus": pa.array(surplus[current_idx], mask=current_idx < 0),
    }
    best_cols = {"best": group[best_idx], "gain": gain[best_idx]}
    return pa.table(
        {
            "node": node[node_starts],
            "strength": strength[node_starts],
            **current_cols,
            **best_cols,
        }
    )


def _serialize_by_block(
    block_ids: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.Table:
    """Serialize the rows of `columns` into one Arrow IPC stream per destination block."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max())), kind="stable"
    )
    block_starts = _run_starts(block_ids[order])
    payloads = []
    batch = pa.record_batch(
        {name: _downcast_to_int32(values)[order] for name, values in columns.items()}
    )
    for start, end in pairwise([*block_starts.tolist(), len(batch)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table({"block": block_ids[order[block_starts]], "parcel": payloads})


def _deserialize_messages(messages: pa.Table) -> dict[str, np.ndarray]:
    tables = [
        pa.ipc.open_stream(payload).read_all()
        for payload in messages["parcel"].to_pylist()
    ]
    return _to_numpy_columns(pa.concat_tables(tables, promote_options="permissive"))


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    fits_int32 = (
        values.dtype == np.int64
        and -(1 << 31) <= values.min()
        and values.max() < 1 << 31
    )
    return values.astype(np.int32) if fits_int32 else values


def _to_numpy_columns(rows: pa.Table) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))
