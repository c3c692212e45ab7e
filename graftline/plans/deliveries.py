"""Configuration for a delivery of source files, and the stages that load it into the warehouse."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from graftline.analytes import ANALYTES, Analyte
from graftline.functions.chart_fields import LENIENT_RULES, ChartRules
from graftline.plans import donors, lab_reports, labs, registry
from graftline.sources import pdf
from graftline.sources.csv_export import read_export
from graftline.sources.documents import Decoder, read_pdf_folder
from graftline.sources.scratch import materialize
from graftline.sources.site_files import read_site_files
from graftline.sources.store import Snapshot
from graftline.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class Stage:
    """The load step for one source. Reads do not depend on the warehouse, so all sources are read concurrently."""

    path: str | None
    read: Callable[[SparkSession, str], DataFrame]
    apply: Callable[[Snapshot, DataFrame], Snapshot]


Stages = Mapping[str, Stage]
"""Named stages in execution order. Each receives the snapshot produced by the previous stage."""


@dataclass(frozen=True)
class Delivery:
    """Source file paths and read options. Sources without a path are skipped."""

    registry_export: str | None = None
    """A CSV file, or a folder of CSV part files."""
    registry_files: str | None = None
    """A folder of registry CSV files from external sites, each with its own header."""
    registry_workbooks: str | None = None
    """A folder of ``.xlsx`` workbooks whose sheets have the same layout as ``registry_files``."""
    lab_extract: str | None = None
    """A CSV file, or a folder of CSV part files."""
    lab_files: str | None = None
    """A folder of lab CSV files from external sites, each with its own columns."""
    lab_reports: str | None = None
    """A folder of lab reports as PDF files."""
    donor_charts: str | None = None
    """A folder of PDF files."""
    analytes: Sequence[Analyte] = ANALYTES
    chart_rules: ChartRules = field(default_factory=lambda: LENIENT_RULES)
    chart_decoder: Decoder = pdf.page_texts
    report_decoder: Decoder = pdf.page_texts
    """Reads the reports' text layer. For scans without one, pass a function that calls an OCR engine."""
    skip_stored_labs: bool = False
    date_spellings: Sequence[str] = ()
    """Additional date formats used by the sources, such as ``d.M.yyyy``. Tried in order, before the defaults."""

    def stages(self) -> Stages:
        """Return this delivery's stages. Labs load before charts so that no result is matched to a new donor."""
        date_options = {"spellings": self.date_spellings}
        lab_options = {
            "analytes": self.analytes,
            "skip_stored": self.skip_stored_labs,
            **date_options,
        }
        stages = {
            "registry": Stage(self.registry_export, self._read_registry, registry.load),
            "site_registry": Stage(
                self.registry_files,
                read_site_files,
                partial(registry.load_site_files, **date_options),
            ),
            "workbooks": Stage(
                self.registry_workbooks,
                read_workbooks,
                partial(registry.load_site_files, **date_options),
            ),
            "labs": Stage(
                self.lab_extract, read_export, partial(labs.load, **lab_options)
            ),
            "site_labs": Stage(
                self.lab_files,
                read_site_files,
                partial(labs.load_site_files, **lab_options),
            ),
            "lab_reports": Stage(
                self.lab_reports,
                self._read_reports,
                partial(lab_reports.load, **lab_options),
            ),
            "donors": Stage(self.donor_charts, self._read_charts, donors.load),
        }
        return {name: stage for name, stage in stages.items() if stage.path}

    def _read_registry(self, spark: SparkSession, path: str) -> DataFrame:
        return materialize(
            registry.parse_export(read_export(spark, path), self.date_spellings)
        )

    def _read_reports(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_pdf_folder(
            spark, folder, self.report_decoder, lab_reports.PAGE_BREAK
        )

    def _read_charts(self, spark: SparkSession, folder: str) -> DataFrame:
        chart_texts = read_pdf_folder(spark, folder, self.chart_decoder)
        return materialize(
            donors.parse_charts(chart_texts, self.chart_rules, self.date_spellings)
        )
