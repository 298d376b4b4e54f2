"""Curated legend lists: YAML files to a document table and an entry table.

The only executor-side Python in the library is the per-file step here: PyYAML
parses one file and the result is re-emitted as JSON text. Everything after
that (key presence, value types, defaults, checks) is Spark: the JSON becomes a
VARIANT and ``schema_of_variant`` tells an integer from a decimal, a string, a
boolean or an explicit null, which a struct schema would lose.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import select_sql

LEGEND_FILES = r".*_legends\.yaml$"

PARSED_SCHEMA = "file_name STRING, modified_at TIMESTAMP, status STRING, error STRING, doc_json STRING, entries_json ARRAY<STRING>"

DOCUMENT_KEYS = ("position", "target_count", "legends")
ENTRY_KEYS = ("player_id", "full_name", "legend_score", "tier")


def _finite(obj):
    # JSON has no NaN or infinity; a YAML .nan or .inf becomes its text.
    if isinstance(obj, float) and not math.isfinite(obj):
        return str(obj)
    if isinstance(obj, dict):
        return {str(k) if not isinstance(k, str) else k: _finite(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_finite(v) for v in obj]
    return obj


def _to_json(obj) -> str:
    return json.dumps(_finite(obj), ensure_ascii=False, default=str)


def _parse_one(content: str | None) -> tuple[str, str | None, str | None, list[str] | None]:
    import yaml

    if content is None or not content.strip():
        return "empty", "file is empty", None, None
    try:
        doc = yaml.safe_load(content)
    except yaml.YAMLError as exc:
        return "unparsable", str(exc), None, None
    if doc is None:
        return "empty", "file holds no document", None, None
    if not isinstance(doc, dict):
        return "not_mapping", f"document is a {type(doc).__name__}, not a mapping", _to_json(doc), None
    legends = doc.get("legends")
    entries = [_to_json(e) for e in legends] if isinstance(legends, list) else None
    return "ok", None, _to_json(doc), entries


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parsed = [_parse_one(c) for c in pdf["content"]]
        yield pd.DataFrame(
            {
                "file_name": pdf["file_name"],
                "modified_at": pdf["modified_at"],
                "status": [p[0] for p in parsed],
                "error": [p[1] for p in parsed],
                "doc_json": [p[2] for p in parsed],
                "entries_json": [p[3] for p in parsed],
            }
        )


def parse_curation_files(curation_files: DataFrame, name_pattern: str = LEGEND_FILES) -> DataFrame:
    """One row per legend file: parse status, the document as JSON and each list entry as JSON.

    Files whose name does not match ``name_pattern`` are ignored. Empty,
    unparsable and non-mapping files keep a row with their status so they can be
    reported; the run continues.
    """
    from ..session import ship_package

    ship_package(curation_files.sparkSession)
    files = curation_files.where(F.col("file_name").rlike(name_pattern)).select("file_name", "modified_at", "content")
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)



def _field_sql(v: str, key: str) -> str:
    return f"try_variant_get({v}, '$.{key}', 'variant')"


def _text_sql(v: str, key: str) -> str:
    f = _field_sql(v, key)
    return f"CASE WHEN schema_of_variant({f}) = 'STRING' THEN try_variant_get({f}, '$', 'string') END"


def _integer_sql(v: str, key: str) -> str:
    f = _field_sql(v, key)
    return f"CASE WHEN schema_of_variant({f}) = 'BIGINT' THEN try_variant_get({f}, '$', 'bigint') END"


def _kind_sql(v: str, key: str) -> str:
    return f"schema_of_variant({_field_sql(v, key)})"


def documents(parsed: DataFrame) -> DataFrame:
    """Document table: one row per legend file with its typed top-level fields.

    ``keys`` lists the keys present (a key given as null is present);
    ``readable`` is false for empty, unparsable and non-mapping files;
    ``entries`` counts list entries (0 for an absent or empty list).
    """
    doc = "parse_json(doc_json)"
    readable = "status = 'ok'"
    return select_sql(
        parsed,
        [
            "file_name",
            "modified_at",
            "status",
            "error",
            f"{readable} AS readable",
            f"CASE WHEN {readable} THEN json_object_keys(doc_json) END AS keys",
            f"CASE WHEN {readable} THEN {_text_sql(doc, 'position')} END AS position",
            f"CASE WHEN {readable} THEN {_integer_sql(doc, 'target_count')} END AS target_count",
            "CAST(coalesce(size(entries_json), 0) AS BIGINT) AS entries",
            "entries_json",
        ],
    )


def entries(docs: DataFrame) -> DataFrame:
    """Entry table: one row per list entry of a readable document, entry_idx from 0.

    Typed fields are NULL when absent or not of their type; ``keys`` lists the
    keys present and ``score_text`` is the stated score written as JSON text.
    """
    exploded = select_sql(
        docs,
        ["file_name", "position AS file_position", "target_count", "keys", "posexplode(entries_json) AS (entry_idx, entry_json)"],
        where="readable",
    )
    e = "parse_json(entry_json)"
    score = _field_sql(e, "legend_score")
    score_kind = f"schema_of_variant({score})"
    return select_sql(
        exploded,
        [
            "file_name",
            "file_position",
            "array_contains(keys, 'position') AS file_has_position",
            "target_count",
            "CAST(entry_idx AS INT) AS entry_idx",
            "entry_json",
            "coalesce(json_object_keys(entry_json), CAST(array() AS ARRAY<STRING>)) AS entry_keys",
            f"{_text_sql(e, 'player_id')} AS player_id",
            f"{_text_sql(e, 'full_name')} AS full_name",
            f"{_integer_sql(e, 'legend_score')} AS legend_score",
            f"{_integer_sql(e, 'tier')} AS tier",
            f"{_text_sql(e, 'justification')} AS justification",
            f"{score_kind} AS score_kind",
            f"{_kind_sql(e, 'tier')} AS tier_kind",
            f"{_kind_sql(e, 'player_id')} AS player_id_kind",
            f"{_kind_sql(e, 'justification')} AS justification_kind",
            f"CASE WHEN {score_kind} = 'STRING' THEN to_json({score}) WHEN {score_kind} = 'VOID' THEN NULL "
            "ELSE get_json_object(entry_json, '$.legend_score') END AS score_text",
            "get_json_object(entry_json, '$.player_id') AS player_id_raw",
        ],
    )


def ingest_curation_entries(curation_files: DataFrame) -> DataFrame:
    """One row per list entry with the file's position and target, in the published layout."""
    ents = entries(documents(parse_curation_files(curation_files)))
    return ents.select(
        "file_name",
        "file_position",
        "target_count",
        "entry_idx",
        "player_id",
        "full_name",
        "legend_score",
        "tier",
        "justification",
    )
