"""Load lab results from PDF reports sent by external laboratories.

Each page identifies its patient in a ``Patient: <number>`` line and lists results as ``<test>: <result> at <time>``,
where the test is a case-insensitive analyte code or name. Other lines are headings and remarks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    transform,
    when,
)

from graftline.analytes import ANALYTES, Analyte
from graftline.functions.cells import to_integer, to_number
from graftline.operators.frames import select_without_inlining
from graftline.plans import labs
from graftline.sources.scratch import materialize
from graftline.sources.store import Snapshot

PAGE_BREAK = "\f"
# Emitted by a decoder in place of a character it cannot recognize.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_PATIENT_LINE_PATTERN = r"(?im)^ *Patient *:(.*)$"
_RESULT_LINE_PATTERN = r"(?i)\A *(\w+) *: *(.+?) +at +(.+)"


def parse_result_lines(
    documents: DataFrame,
    analytes: Sequence[Analyte] = ANALYTES,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate decoded reports into one row per result line. Pages are delimited by ``PAGE_BREAK``.

    ``reason`` is null for valid lines. Illegible lines are included because they may have been results, as are files
    that could not be decoded. Results are rejected if their page does not identify exactly one patient.
    """
    line = col("line")
    candidates = _explode_lines(documents).filter(
        line.isNull()
        | line.contains(REPLACEMENT_CHAR)
        | line.rlike(_RESULT_LINE_PATTERN)
    )
    test, result, time = (
        regexp_extract(line, _RESULT_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    extracted = select_without_inlining(
        candidates, "*", test=lower(test), raw_time=time, raw_result=result
    )
    cleaned = labs.clean_pairs(
        extracted.withColumn("raw_result", _strip_unit(col("raw_result"))), spellings
    )
    results = cleaned.withColumn(
        "analyte", explode_outer(_match_analytes(col("test"), analytes))
    )
    reason = (
        when(line.isNull(), "unreadable_file")
        .when(line.contains(REPLACEMENT_CHAR), "illegible")
        .when(col("patient_number").isNull(), "no_patient_number")
        .when(col("analyte").isNull(), "unknown_test")
        .when(col("timestamp_of_lab").isNull(), "bad_time")
        .when(col("analyte_value").isNull(), "bad_result")
    )
    return results.drop("test", "raw_time", "raw_result").withColumn("reason", reason)


def load(
    warehouse: Snapshot,
    documents: DataFrame,
    analytes: Sequence[Analyte] = ANALYTES,
    skip_stored: bool = False,
    spellings: Sequence[str] = (),
) -> Snapshot:
    """Append valid report results for known patients to ``labs``, and invalid lines to ``report_quarantine``."""
    lines = materialize(parse_result_lines(documents, analytes, spellings))
    is_valid = col("reason").isNull()
    results = labs.match_distinct_results(
        lines.filter(is_valid), warehouse["patients"], "source_file"
    )
    rejected = lines.filter(~is_valid).select(
        "source_file", "page_no", "reason", "line"
    )
    order = ["source_file", "patient_id", *labs.RESULT_COLUMNS]
    return labs.append_results(
        warehouse.append(report_quarantine=rejected), results, order, skip_stored
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each ``line`` with its page's ``page_no`` and ``patient_number``. Files without text yield one null line."""
    exploded_pages = posexplode_outer(split("chart_text", PAGE_BREAK)).alias(
        "index", "page"
    )
    patient_matches = array_distinct(
        regexp_extract_all("page", lit(_PATIENT_LINE_PATTERN))
    )
    pages = select_without_inlining(
        documents.select("source_file", exploded_pages), "*", named=patient_matches
    )
    patient_number = to_integer(when(size("named") == 1, get("named", 0)))
    pages = select_without_inlining(
        pages,
        "source_file",
        "page",
        page_no=col("index") + 1,
        patient_number=patient_number,
    )
    return pages.withColumn("line", explode_outer(split("page", "\n"))).drop("page")


def _strip_unit(result: Column) -> Column:
    """Keep only the first token if it is numeric. Parsed with its unit, ``5E-4 g/L`` would lose the exponent."""
    first_token = substring_index(result, " ", 1)
    return when(to_number(first_token).isNotNull(), first_token).otherwise(result)


def _match_analytes(test_name: Column, analytes: Sequence[Analyte]) -> Column:
    """Return an array of the analyte names whose lowercase name or code equals ``test_name``."""
    aliases = lit(
        [
            [analyte.name, analyte.name.lower(), analyte.code.lower()]
            for analyte in analytes
        ]
    )
    return transform(
        F.filter(aliases, lambda entry: test_name.isin(entry[1], entry[2])),
        lambda entry: entry[0],
    )
