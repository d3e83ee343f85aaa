"""Declared schemas of the raw inventory tables.

Every table is read with one of these schemas. Reading never infers types: a
missing column or a column of another type is an error (see ``check_schema``),
so a changed export fails loudly instead of producing NULL-filled reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

_B = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_BOOL = T.BooleanType()
_DBL = T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEVICES = _schema(
    ("device_pk", _B), ("name", _S), ("last_edited", _TS), ("in_service", _BOOL),
    ("service_level", _S), ("type", _S), ("physicalsubtype", _S), ("virtualsubtype", _S),
    ("serial_no", _S), ("asset_no", _S), ("virtual_host", _BOOL), ("network_device", _BOOL),
    ("total_cpus", _B), ("core_per_cpu", _B), ("threads_per_core", _B), ("cpu_speed", _DBL),
    ("ram", _DBL), ("ram_size_type", _S), ("os_fk", _B), ("os_name", _S), ("os_version", _S),
    ("os_version_no", _S), ("os_architecture", _S), ("bios_version", _S), ("bios_revision", _S),
    ("bios_release_date", _D), ("hardware_fk", _B), ("storage_room_fk", _B),
    ("calculated_rack_fk", _B), ("calculated_room_fk", _B), ("calculated_building_fk", _B),
)

MOUNTPOINTS = _schema(
    ("mountpoint_pk", _B), ("device_fk", _B), ("mountpoint", _S), ("label", _S),
    ("filesystem", _S), ("fstype_name", _S), ("capacity", _B), ("free_capacity", _B),
    ("last_edited", _TS),
)

DEVICE_RESOURCES = _schema(("device_fk", _B), ("resource_fk", _B), ("relation", _S))

IP_ADDRESSES = _schema(
    ("ipaddress_pk", _B), ("device_fk", _B), ("ip_address", _S), ("label", _S),
    ("last_updated", _TS),
)

DNS_RECORDS = _schema(
    ("dnsrecord_pk", _B), ("dnszone_fk", _B), ("zone_name", _S), ("name", _S), ("type", _S),
    ("content", _S), ("ttl", _B), ("changed", _TS),
)

COMPONENTS = _schema(
    ("component_pk", _B), ("device_fk", _B), ("kind", _S), ("name", _S), ("version", _S),
    ("model_fk", _B), ("discovered_at", _TS),
)

CLOUD_INSTANCES = _schema(
    ("cloudinstance_pk", _B), ("device_fk", _B), ("vendor_fk", _B), ("account", _S),
    ("service_name", _S), ("instance_id", _S), ("instance_name", _S), ("instance_type", _S),
    ("status", _S), ("location", _S), ("notes", _S),
)

LINE_ITEM = T.StructType([
    T.StructField("purchaselineitem_pk", _B, True),
    T.StructField("cost", _MONEY, True),
    T.StructField("device_fks", T.ArrayType(_B, True), True),
])

PURCHASE_ORDERS = _schema(
    ("purchase_pk", _B), ("po_date", _D), ("cost", _MONEY), ("order_no", _S), ("cc_code", _S),
    ("cc_description", _S), ("line_items", T.ArrayType(LINE_ITEM, True)),
)

VENDOR_CATALOG = _schema(("vendor_pk", _B), ("name", _S))

MODELS = _schema(
    ("model_pk", _B), ("model_class", _S), ("name", _S), ("vendor_fk", _B), ("type_id", _B),
    ("size_ru", _DBL),
)

LIFECYCLE_ENTRY = T.StructType([
    T.StructField("version", _S, True),
    T.StructField("eol", _D, True),
    T.StructField("eos", _D, True),
])

OPERATING_SYSTEMS = _schema(
    ("os_pk", _B), ("name", _S), ("vendor_fk", _B), ("category_name", _S),
    ("lifecycle", T.ArrayType(LIFECYCLE_ENTRY, True)),
)

LOCATIONS = _schema(
    ("location_pk", _B), ("kind", _S), ("name", _S), ("row_name", _S), ("parent_fk", _B),
)

RAW_TABLES: dict[str, T.StructType] = {
    "devices": DEVICES,
    "mountpoints": MOUNTPOINTS,
    "device_resources": DEVICE_RESOURCES,
    "ip_addresses": IP_ADDRESSES,
    "dns_records": DNS_RECORDS,
    "components": COMPONENTS,
    "cloud_instances": CLOUD_INSTANCES,
    "purchase_orders": PURCHASE_ORDERS,
    "vendor_catalog": VENDOR_CATALOG,
    "models": MODELS,
    "operating_systems": OPERATING_SYSTEMS,
    "locations": LOCATIONS,
}

#: Mounts whose capacities keep fractions of a MB.
MOUNTPOINTS_DECIMAL = T.StructType([
    T.StructField(f.name, T.DecimalType(23, 4) if f.name in ("capacity", "free_capacity") else f.dataType)
    for f in MOUNTPOINTS.fields
])

STAGED_DEVICES = _schema(
    ("device_pk", _B), ("name", _S), ("serial_no", _S), ("addresses", T.ArrayType(_S)), ("discovered_at", _TS),
)

DEVICE_CHANGES = _schema(
    ("change_pk", _B), ("device_fk", _B), ("op", _S), ("changed_at", _TS), ("name", _S), ("service_level", _S),
    ("in_service", _BOOL), ("os_fk", _B), ("os_version", _S), ("calculated_rack_fk", _B),
)

TITLE_VARIANTS = _schema(("variant_pk", _B), ("title", _S), ("product", _S))

#: Discovery feeds and lists that the report does not read.
FEED_TABLES: dict[str, T.StructType] = {
    "staged_devices": STAGED_DEVICES, "device_changes": DEVICE_CHANGES, "title_variants": TITLE_VARIANTS,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    # Nullability and field metadata do not matter; names and types do.
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_by_name = {f.name: f.dataType for f in found.fields}
        return all(
            f.name in found_by_name and _same_type(f.dataType, found_by_name[f.name])
            for f in declared.fields
        )
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    if declared == MOUNTPOINTS_DECIMAL["capacity"].dataType:  # whole and fractional MB both fit
        return isinstance(found, T.LongType) or isinstance(found, T.DecimalType) and found.scale <= 4 and found.precision - found.scale <= 19
    return declared == found


def check_schema(name: str, declared: T.StructType, found: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found_by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_by_name:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, found_by_name[field.name]):
            problems.append(
                f"column {field.name} is {found_by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
