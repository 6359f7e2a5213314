"""DataFrame fingerprints for detecting input changes across Spark sessions."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.filesystem import escape_glob

_EXPRESSION_ID = re.compile(r'"id":\d+,"jvmId":"[^"]*"')


def input_fingerprint(df: DataFrame) -> str:
    """Hash a DataFrame's query plan and its input files' paths, sizes and modification times.

    Spark lists the files under the plan's root paths without reading their contents. Changes to
    sources other than files or inline data cannot be detected, so those sources produce a new
    fingerprint on every call.
    """
    plan = df._jdf.queryExecution().analyzed()
    hash_inputs = [_normalize_expression_ids(plan.toJSON())]
    root_paths = []
    for leaf in _iter_scala_seq(plan.collectLeaves()):
        relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
        relation_type = relation.getClass().getSimpleName()
        if relation_type == "HadoopFsRelation":
            root_paths += [
                root.toString()
                for root in _iter_scala_seq(relation.location().rootPaths())
            ]
            hash_inputs.append(relation.options().toString())
        elif relation_type in ("LocalRelation", "Range", "OneRowRelation"):
            hash_inputs.append(str(leaf.semanticHash()))
        else:
            hash_inputs.append(uuid.uuid4().hex)
    if not plan.subqueriesAll().isEmpty():
        hash_inputs.append(uuid.uuid4().hex)
    if root_paths:
        reader = df.sparkSession.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(sorted(set(map(escape_glob, root_paths))))
        checksum_df = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        )
        hash_inputs += [*root_paths, str(checksum_df.first()[0])]
    return hashlib.sha256("\n".join(hash_inputs).encode()).hexdigest()


def _normalize_expression_ids(plan_json: str) -> str:
    """Replace session-specific expression IDs with sequential IDs in order of appearance."""
    id_map: dict[str, int] = {}
    return _EXPRESSION_ID.sub(
        lambda m: str(id_map.setdefault(m[0], len(id_map))), plan_json
    )


def _iter_scala_seq(sequence: Any) -> Iterator[Any]:
    return map(sequence.apply, range(sequence.size()))
