"""Declarative description of each listing kind.

A kind names its envelope key (where a response body keeps its records), the
strict check a record must pass, the typed columns of its normalized table and
the column that names a resource. The normalize_* queries, the quarantine, the
drift reports and the migration checks are all driven by these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshot_audit.functions.json import FieldRule, RecordCheck, get_sql

STR = ("string", "null")
INT = ("integer", "null")
BOOL = ("boolean", "null")
OBJ = ("object",)
OBJ_OR_NULL = ("object", "null")
STR_ONLY = ("string",)


@dataclass(frozen=True)
class KindSpec:
    kind: str
    envelope: str
    check: RecordCheck
    # (output column, SQL type, SQL template of the value; {rec} is the record column), in order.
    columns: tuple[tuple[str, str, str], ...]
    name_column: str

    def column_sql(self, rec: str = "rec") -> list[str]:
        """SQL text of each output value, cast to its type."""
        return [f"CAST({tmpl.format(rec=rec)} AS {type_})" for _, type_, tmpl in self.columns]

    def output_columns(self, rec: str = "rec") -> list[Column]:
        return [F.expr(sql).alias(name) for sql, (name, _, _) in zip(self.column_sql(rec), self.columns)]

    def name_sql(self, rec: str = "rec") -> str:
        """SQL text of the value that names the resource."""
        return self.column_sql(rec)[self.column_names.index(self.name_column)]

    def fields_sql(self, rec: str = "rec") -> str:
        """SQL text of the normalized row as array<struct<field, value>>, values as text."""
        pairs = [f"named_struct('field', '{n}', 'value', CAST({sql} AS STRING))" for sql, n in zip(self.column_sql(rec), self.column_names)]
        return f"array({', '.join(pairs)})"

    def row_json_sql(self, rec: str = "rec", extra: tuple[str, ...] = ()) -> str:
        """SQL text of the normalized row as a JSON object, columns in order, nulls written.

        ``extra`` names columns beside the record that go first.
        """
        fields = ", ".join([f"'{c}', {c}" for c in extra] + [f"'{n}', {sql}" for sql, n in zip(self.column_sql(rec), self.column_names)])
        return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"

    @property
    def column_names(self) -> list[str]:
        return [name for name, _, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {type_}" for name, type_, _ in self.columns)


def _is_keyvault(rec: str) -> str:
    return f"coalesce({get_sql(rec, 'backend_type', 'string')} = 'AZURE_KEYVAULT', false)"


def _schedule_is_object(rec: str) -> str:
    return f"try_variant_get({rec}, '$.settings.schedule', 'struct<>') IS NOT NULL"


def _text(path: str, type_: str = "string") -> str:
    # SQL template of a field value; {rec} is filled in with the record column.
    return "try_variant_get({rec}, '$." + path + "', '" + type_ + "')"


def _flag(backend: str) -> str:
    # Booleans held as text, as the migration report has always shown them.
    return "CASE WHEN " + _text("backend_type") + f" = '{backend}' THEN 'true' ELSE 'false' END"


def _keyvault_only(path: str) -> str:
    return "CASE WHEN coalesce(" + _text("backend_type") + " = 'AZURE_KEYVAULT', false) THEN " + _text(path) + " END"


USERS = KindSpec(
    kind="users",
    envelope="Resources",
    check=RecordCheck((
        FieldRule("userName", STR),
        FieldRule("active", BOOL),
        FieldRule("displayName", STR, required=False),
    )),
    columns=(
        ("displayName", "string", _text("displayName")),
        ("userName", "string", _text("userName")),
        ("active", "boolean", _text("active", "boolean")),
    ),
    name_column="userName",
)

GROUPS = KindSpec(
    kind="groups",
    envelope="Resources",
    check=RecordCheck((FieldRule("displayName", STR),)),
    columns=(("displayName", "string", _text("displayName")),),
    name_column="displayName",
)

SECRET_SCOPES = KindSpec(
    kind="secret_scopes",
    envelope="scopes",
    check=RecordCheck((
        FieldRule("name", STR),
        FieldRule("backend_type", STR),
        FieldRule("keyvault_metadata", OBJ, only_if=_is_keyvault),
        FieldRule("keyvault_metadata.resource_id", STR, only_if=_is_keyvault),
        FieldRule("keyvault_metadata.dns_name", STR, only_if=_is_keyvault),
    )),
    columns=(
        ("name", "string", _text("name")),
        ("databricks_scope", "string", _flag("DATABRICKS")),
        ("azure_keyvault_scope", "string", _flag("AZURE_KEYVAULT")),
        ("keyvault_resource_id", "string", _keyvault_only("keyvault_metadata.resource_id")),
        ("keyvault_dns_name", "string", _keyvault_only("keyvault_metadata.dns_name")),
    ),
    name_column="name",
)

INSTANCE_POOLS = KindSpec(
    kind="instance_pools",
    envelope="instance_pools",
    check=RecordCheck((
        FieldRule("instance_pool_name", STR),
        FieldRule("min_idle_instances", INT),
        FieldRule("node_type_id", STR),
        FieldRule("idle_instance_autotermination_minutes", INT),
        FieldRule("azure_attributes", OBJ),
        FieldRule("azure_attributes.availability", STR),
        FieldRule("enable_elastic_disk", BOOL),
    )),
    columns=(
        ("name", "string", _text("instance_pool_name")),
        ("min_idle_instances", "bigint", _text("min_idle_instances", "bigint")),
        ("node_type_id", "string", _text("node_type_id")),
        ("autotermination_minutes", "bigint", _text("idle_instance_autotermination_minutes", "bigint")),
        ("instance_availability", "string", _text("azure_attributes.availability")),
        ("elastic_disk_enabled", "boolean", _text("enable_elastic_disk", "boolean")),
    ),
    name_column="name",
)

CLUSTERS = KindSpec(
    kind="clusters",
    envelope="clusters",
    check=RecordCheck((
        FieldRule("cluster_name", STR),
        FieldRule("spark_version", STR),
        FieldRule("azure_attributes", OBJ),
        FieldRule("azure_attributes.first_on_demand", INT),
        FieldRule("azure_attributes.availability", STR),
        FieldRule("autotermination_minutes", INT),
        FieldRule("node_type_id", STR),
    )),
    columns=(
        ("cluster_name", "string", _text("cluster_name")),
        ("dbr_version", "string", _text("spark_version")),
        ("first_on_demand", "bigint", _text("azure_attributes.first_on_demand", "bigint")),
        ("availability", "string", _text("azure_attributes.availability")),
        ("autotermination_minutes", "bigint", _text("autotermination_minutes", "bigint")),
        ("instance_type", "string", _text("node_type_id")),
    ),
    name_column="cluster_name",
)

JOBS = KindSpec(
    kind="jobs",
    envelope="jobs",
    check=RecordCheck((
        FieldRule("settings", OBJ),
        FieldRule("settings.name", STR),
        FieldRule("settings.format", STR),
        FieldRule("job_type", STR, required=False),
        FieldRule("settings.timeout_seconds", INT, required=False),
        FieldRule("settings.schedule", OBJ_OR_NULL, required=False),
        FieldRule("settings.schedule.quartz_cron_expression", STR, only_if=_schedule_is_object),
        FieldRule("settings.schedule.timezone_id", STR, only_if=_schedule_is_object),
    )),
    columns=(
        ("job_name", "string", _text("settings.name")),
        ("job_type", "string", _text("job_type")),
        ("job_format", "string", _text("settings.format")),
        ("cron_schedule", "string", _text("settings.schedule.quartz_cron_expression")),
        ("timezone", "string", _text("settings.schedule.timezone_id")),
        ("timeout_seconds", "bigint", _text("settings.timeout_seconds", "bigint")),
    ),
    name_column="job_name",
)

OBJECTS = KindSpec(
    kind="objects",
    envelope="objects",
    check=RecordCheck((
        FieldRule("path", STR_ONLY),
        FieldRule("object_type", STR),
    )),
    columns=(
        # Text after the last '/', the whole path without one, '' after a trailing '/'.
        ("file_name", "string", "substring_index(" + _text("path") + ", '/', -1)"),
        ("file_path", "string", _text("path")),
        ("file_type", "string", _text("object_type")),
    ),
    name_column="file_path",
)

KINDS: dict[str, KindSpec] = {
    spec.kind: spec
    for spec in (USERS, GROUPS, SECRET_SCOPES, INSTANCE_POOLS, CLUSTERS, JOBS, OBJECTS)
}
