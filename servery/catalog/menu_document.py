"""Read and write the menu document used by ordering devices: one JSON array of eight sections.

The document is written as sorted text, one entry per line, so no task has to hold all of it in memory.
Concatenating the part files in order gives the full document.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame

from servery.catalog.menu_entries import LANGUAGE, SECTIONS
from servery.functions.sql import literals, translate
from servery.model.tables import Tables
from servery.operators.joins import union_all
from servery.operators.ordering import number_rows
from servery.sources.scratch import scratch_scope, stage
from servery.sources.store import Store

META_SECTION = "META-INFO"
SECTION_NAMES = dict(enumerate([META_SECTION, *SECTIONS], start=1))

# Within a section, lines sort as opening, entries, closing. Only entries are indented.
_OPENING, _ENTRY, _CLOSING = range(3)
_INDENT = "  "


def write_menu_document(store: Store, version: int, created_at: datetime) -> None:
    """Export the store's catalogue to `menu_document`. The previous version stays visible until the commit."""
    wrapper_lines = _build_wrapper_lines(version, created_at)
    wrapper_df = store.spark.range(1, numPartitions=1).selectExpr(
        f"stack({len(wrapper_lines)}, {', '.join(map(literals, wrapper_lines))}) AS (section_no, part, value)"
    )
    with scratch_scope(store.spark), store.transaction() as transaction:
        lines = union_all([_build_entry_lines(store), wrapper_df])
        transaction.replace("menu_document", lines.orderBy("section_no", "part", "id"))


def read_menu_document(store: Store) -> DataFrame:
    """Read the exported document's entries as `section_no`, `position`, `section` and JSON `entry`."""
    raw_lines = store.spark.read.text(store.folders("menu_document")).selectExpr(
        "value",
        "CAST(split_part(_metadata.file_name, '-', 2) AS int) AS piece",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    lines = number_rows(raw_lines, ["piece", "file", "block", "place"], "line")
    # Safe to collect: only one line per section matches.
    section_starts = sorted(
        line
        for (line,) in lines.filter("startswith(value, '{')").select("line").collect()
    )
    section_no_expr = " + ".join(
        f"IF(line >= {start}, 1, 0)" for start in section_starts
    )
    return (
        lines.filter(f"line = {section_starts[0]} OR startswith(value, '{_INDENT}')")
        .selectExpr("line", "value", f"{section_no_expr} AS section_no")
        .selectExpr(
            "section_no",
            f"greatest(line - element_at(array({literals(section_starts)}), section_no), 1) AS position",
            f"{translate('section_no', SECTION_NAMES)} AS section",
            "trim(BOTH ' ,' FROM value) AS entry",
        )
    )


def _build_entry_lines(tables: Tables) -> DataFrame:
    """Format each entry as a line, with a trailing comma unless it is the last in its section."""
    entries = stage(
        union_all(
            SECTIONS[name](tables).selectExpr(
                f"{section_no} AS section_no", "id", "entry"
            )
            for section_no, name in SECTION_NAMES.items()
            if name in SECTIONS
        )
    )
    last_ids = dict.fromkeys(SECTION_NAMES) | dict(
        entries.groupBy("section_no").max("id").collect()
    )
    line_expr = f"concat('{_INDENT}', entry, IF(id < {translate('section_no', last_ids)}, ',', ''))"
    return entries.selectExpr(
        "section_no", f"{_ENTRY} AS part", "id", f"{line_expr} AS value"
    )


def _build_wrapper_lines(
    version: int, created_at: datetime
) -> list[tuple[int, int, str]]:
    """Build the metadata, opening and closing lines as (section number, part, text)."""
    metadata = {
        "type": META_SECTION,
        "version": f"{created_at.year}.{version}",
        "acceptedLanguages": [LANGUAGE],
        "standardLanguage": LANGUAGE,
        "creationDate": f"{created_at:%Y-%m-%d %H:%M:%S}",
    }
    lines = [(1, _OPENING, "["), (1, _ENTRY, json.dumps(metadata) + ",")]
    for section_no, name in SECTION_NAMES.items():
        if name in SECTIONS:
            lines.append((section_no, _OPENING, f'{{"type": "{name}", "contents": ['))
            lines.append(
                (
                    section_no,
                    _CLOSING,
                    "]}," if section_no < len(SECTION_NAMES) else "]}]",
                )
            )
    return lines
