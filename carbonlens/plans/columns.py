"""Single-step views of the cleaning pipeline, each over the whole raw table.

They expose one derived column at a time with its row key, which is how the
cleaning rules are inspected and tested on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions.dates import DEFAULT_AS_OF
from carbonlens.operators import prepare as prep
from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.ordinal import with_file_position
from carbonlens.sources.tables import read_input, table_path


def _projects(spark, data_dir):
    return read_projects(spark, table_path(data_dir, "projects"))


def _credits(spark, data_dir):
    return read_credits(spark, table_path(data_dir, "credits"))


def read_projects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw registry with tokens nulled and input_ordinal."""
    return _projects(spark, data_dir)


def read_credits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction log with tokens nulled and row_ordinal."""
    return _credits(spark, data_dir)


def with_row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw credit rows, values untouched, tagged with their file position."""
    raw = read_input(spark, table_path(data_dir, "credits"))
    tagged = with_file_position(raw, "row_ordinal")
    cols = {"project_id": "string", "quantity": "double", "transaction_date": "string"}
    return tagged.select("row_ordinal", *[
        (F.col(c).cast(t) if c in raw.columns else F.lit(None).cast(t)).alias(c) for c, t in cols.items()])


def normalize_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.normalize_volume(_credits(spark, data_dir)).select("row_ordinal", "volume")


def synthetic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return (prep.synthetic_price(prep.normalize_volume(_credits(spark, data_dir)))
            .select("row_ordinal", "volume", "price"))


def parse_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.parse_transaction_date(_credits(spark, data_dir)).select("row_ordinal", "transaction_date")


def prepare_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.prepare_credits(_credits(spark, data_dir))


def fallback_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with its country column removed, then the positional fallback applied."""
    return (prep.fallback_country(_projects(spark, data_dir).drop("country"))
            .select("input_ordinal", "project_id", "country"))


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.normalize_country(_projects(spark, data_dir)).select("input_ordinal", "project_id", "country")


def parse_project_dates(spark: SparkSession, data_dir: str, date_format: str | None = None) -> DataFrame:
    return (prep.parse_project_dates(_projects(spark, data_dir), date_format)
            .select("input_ordinal", "project_id", "first_issuance_at", "first_retirement_at"))


def repair_project_dates(spark: SparkSession, data_dir: str, date_format: str | None = "dd/MM/yyyy",
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projects whose dates aren't ISO, with what ``date_format`` recovers."""
    return prep.repair_project_dates(_projects(spark, data_dir), date_format, as_of)


def fill_project_dates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return (prep.fill_project_dates(prep.parse_project_dates(_projects(spark, data_dir)), as_of)
            .select("input_ordinal", "project_id", "first_issuance_at", "first_retirement_at"))


def implementation_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    df = prep.prepare_projects(_projects(spark, data_dir), as_of)
    return df.select("input_ordinal", "project_id", "implementation_year")


def project_duration(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    df = prep.prepare_projects(_projects(spark, data_dir), as_of)
    return df.select("input_ordinal", "project_id", "project_duration")


def co2_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.co2_reduced(_projects(spark, data_dir)).select("input_ordinal", "project_id", "co2_reduced")


def prepare_projects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return prep.prepare_projects(_projects(spark, data_dir), as_of)
