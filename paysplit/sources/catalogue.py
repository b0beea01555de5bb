"""Declared schemas of the source tables and a reader that enforces them.

Every source is read with its declared ``StructType`` so column pruning and
filter pushdown reach the Parquet scan and a drifted file fails loudly instead
of silently changing types downstream.
"""

from __future__ import annotations

import functools
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column lists and types of the source tables, in file order.
TABLE_DDL = {
    "procedure_lines": (
        "line_id bigint, encounter_id bigint, account_id bigint, proc_code bigint, proc_origin string, "
        "proc_classification string, proc_type_id bigint, proc_group_id bigint, proc_description string, "
        "internal_proc_id bigint, package_id bigint, prescription_id bigint, surgery_id bigint, "
        "report_physician_id string, executor_id string, provider_tax_id string, role string, "
        "specialty_id bigint, insurer_id bigint, sector_id bigint, fee_code_raw string, credit_holder string, "
        "sus_act_type string, sus_service_type string, checkup_stage bigint, quantity decimal(15,2), "
        "proc_value decimal(15,2), physician_value decimal(15,2), anaesthetist_value decimal(15,2), "
        "materials_value decimal(15,2), assistants_value decimal(15,2), operating_cost_value decimal(15,2), "
        "recorded_rule_id bigint, recorded_criterion_id bigint, exclusion_reason_id bigint, "
        "denial_status bigint, performed_at timestamp_ntz, billed_at timestamp_ntz, updated_at timestamp_ntz, "
        "participants array<struct<partic_seq: int, person_id: string, provider_tax_id: string, role: string, "
        "specialty_id: bigint, sus_participated: string, credit_holder: string, sus_act_type: string, "
        "sus_service_type: string, participant_value: decimal(15,2), recorded_rule_id: bigint, "
        "recorded_criterion_id: bigint, updated_at: timestamp_ntz>>"
    ),
    "payouts": (
        "payout_id bigint, line_id bigint, partic_seq int, batch_id bigint, account_id bigint, "
        "origin_payout_id bigint, physician_id string, payout_value decimal(15,2), released_value decimal(15,2), "
        "status string, released_at timestamp_ntz, performed_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "payout_batches": (
        "batch_id bigint, status string, approved_at timestamp_ntz, last_email_at timestamp_ntz, "
        "updated_at timestamp_ntz, invoices array<struct<invoice_seq: bigint, invoice_no: string, "
        "updated_at: timestamp_ntz>>, settlements array<timestamp_ntz>, "
        "items array<struct<item_seq: bigint, type_id: bigint, amount: decimal(15,2)>>"
    ),
    "accounts": (
        "account_id bigint, encounter_id bigint, establishment_id bigint, insurer_id bigint, category_id string, "
        "protocol_no string, protocol_seq bigint, protocol_status string, protocol_final_at timestamp_ntz, "
        "original_user string, settlement_status string, cancelled string, reference_month timestamp_ntz, "
        "period_start timestamp_ntz, period_end timestamp_ntz, protocol_at timestamp_ntz, "
        "updated_at timestamp_ntz, stages array<struct<stage_seq: bigint, stage_id: bigint, class_id: bigint, "
        "class_label: string, started_at: timestamp_ntz, ended_at: timestamp_ntz>>"
    ),
    "encounters": (
        "encounter_id bigint, patient_name string, responsible_physician_id string, establishment_id bigint, "
        "encounter_type string, clinic bigint, accommodation string, return_visit string, "
        "price_category string, admitted_at timestamp_ntz, discharged_at timestamp_ntz"
    ),
    "people": (
        "person_id string, full_name string, tax_id string, council_seq bigint, is_physician string, "
        "updated_at timestamp_ntz"
    ),
    "payout_criteria": (
        "criterion_id bigint, rule_id bigint, rule_description string, calc_mode string, "
        "rate_procedure decimal(5,2), rate_physician decimal(5,2), rate_anaesthetist decimal(5,2), "
        "rate_materials decimal(5,2), rate_assistants decimal(5,2), rate_operating_cost decimal(5,2), "
        "fixed_value decimal(15,2), minimum_value decimal(15,2), limit_value decimal(15,2), fee_flag string, "
        "package_percent_flag string, calc_flag string, encounter_type_calc string, "
        "quantity_limit_flag string, base_field string, report_release_flag string, prior_rule_seq bigint, "
        "observation string, valid_from timestamp_ntz, valid_to timestamp_ntz, proc_code bigint, "
        "proc_origin string, internal_proc_id bigint, role string, insurer_id bigint, "
        "establishment_id bigint, executor_id string, encounter_type string, package_kind string, "
        "special_values array<struct<proc_code: bigint, unit_value: decimal(15,2)>>, updated_at timestamp_ntz"
    ),
    "rule_shares": (
        "rule_id bigint, item_seq bigint, category_id bigint, person_id string, share_pct decimal(5,2), "
        "third_party_ref string, beneficiary string, role string, balance_flag string, ends_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "return_denials": (
        "return_id bigint, reverses_return_id bigint, return_status string, returned_at timestamp_ntz, "
        "return_item_id bigint, account_id bigint, line_id bigint, partic_seq int, proc_code bigint, "
        "reason_code string, billed_value decimal(15,2), denied_value decimal(15,2)"
    ),
    "audit_findings": (
        "audit_id bigint, audit_kind string, audited_at timestamp_ntz, line_id bigint, reason_id bigint, "
        "item_kind string, billed_value decimal(15,2), adjusted_value decimal(15,2)"
    ),
    "reference_codes": "domain string, code string, label string, number bigint",
    "roster_feed": "delivery_id bigint, institution_id string, received_at timestamp_ntz, payload string",
    "price_editions": (
        "establishment_id bigint, insurer_id bigint, category_id string, valid_from timestamp_ntz, edition bigint"
    ),
    "audit_history": (
        "history_id bigint, line_id bigint, reason_code string, original_value decimal(15,2), "
        "denied_value decimal(15,2), reported_value decimal(15,2), history_at timestamp_ntz"
    ),
    "share_history": (
        "version_id bigint, rule_id bigint, item_seq bigint, person_id string, beneficiary string, "
        "share_pct decimal(5,2), starts_at timestamp_ntz, ends_at timestamp_ntz"
    ),
}

# Tables that the daily validation covers; histories and price lists are kept by other systems.
TABLES = tuple(name for name in TABLE_DDL if name not in ("price_editions", "audit_history", "share_history"))


@functools.lru_cache(maxsize=None)
def _schema_json(name: str) -> str:
    return StructType.fromDDL(TABLE_DDL[name]).json()


def table_schema(name: str) -> StructType:
    """The declared schema of a source table (a fresh object; the DDL is parsed once per process)."""
    return StructType.fromJson(json.loads(_schema_json(name)))


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table from ``base`` with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(base, name))


class Tables:
    """Lazy access to the source tables under one folder.

    ``Tables(spark, base).procedure_lines`` is a DataFrame; nothing is read
    until an action runs, and each access builds a fresh scan so Catalyst can
    prune it independently.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def file_schema(self, name: str) -> StructType:
        """The schema stored in the files, for drift checks."""
        return self.spark.read.parquet(table_path(self.base, name)).schema


class JdbcTables(Tables):
    """The same source tables read from a database over JDBC, in parallel.

    ``partitions`` maps a table to ``(column, lower, upper, count)``: Spark
    issues ``count`` range queries on that numeric column, so a large table
    is read by many tasks at once.  Every read is cast to the declared
    schema, so the rest of the library sees the same types as from Parquet.
    Filters and column selections are pushed into the database queries.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 partitions: dict[str, tuple[str, int, int, int]] | None = None, prefix: str = ""):
        super().__init__(spark, url)
        self.url = url
        self.properties = dict(properties or {})
        self.partitions = dict(partitions or {})
        self.prefix = prefix

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_DDL:
            raise AttributeError(name)
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.prefix + name)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if name in self.partitions:
            column, lower, upper, count = self.partitions[name]
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", count))
        df = reader.load()
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name).fields])

    def file_schema(self, name: str) -> StructType:
        return self.__getattr__(name).schema
