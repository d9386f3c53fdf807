"""Declared schemas of the banking feeds and of the published event."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "date": T.DateType(),
    "tinyint": T.ByteType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}


def _columns(*pairs: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in pairs])


# Column names and types of the feeds, in delivery (CSV header) order.
ACCOUNTS = _columns(
    ("load_date", "date"), ("active_ind", "tinyint"), ("account_id", "string"), ("source_sys", "string"),
    ("account_start_date", "timestamp"), ("legal_title_1", "string"), ("legal_title_2", "string"),
    ("tax_id_type", "string"), ("tax_id", "string"), ("branch_code", "string"), ("country", "string"),
)
RELATIONS = _columns(
    ("load_date", "date"), ("account_id", "string"), ("party_id", "string"), ("relation_type", "string"),
    ("relation_start_date", "timestamp"),
)
ADDRESSES = _columns(
    ("load_date", "date"), ("party_id", "string"), ("address_line_1", "string"), ("address_line_2", "string"),
    ("city", "string"), ("postal_code", "string"), ("country_of_address", "string"),
    ("address_start_date", "date"),
)
BRANCHES = _columns(("branch_code", "string"), ("branch_name", "string"), ("country", "string"))


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL column list, e.g. ``load_date date, account_id string``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


ACCOUNTS_DDL = ddl(ACCOUNTS)
RELATIONS_DDL = ddl(RELATIONS)
ADDRESSES_DDL = ddl(ADDRESSES)
BRANCHES_DDL = ddl(BRANCHES)

ENTITY_SCHEMAS = {"accounts": ACCOUNTS, "relations": RELATIONS, "addresses": ADDRESSES}
ENTITY_DDL = {name: ddl(schema) for name, schema in ENTITY_SCHEMAS.items()}
_BY_DDL = {ddl(s): s for s in (ACCOUNTS, RELATIONS, ADDRESSES, BRANCHES)}


def struct_type(text: str) -> T.StructType:
    """The ``StructType`` of one of the declared DDL column lists."""
    try:
        return _BY_DDL[text]
    except KeyError:
        raise ValueError(f"not a declared schema: {text!r}") from None


def column_names(text: str) -> list[str]:
    return [f.name for f in struct_type(text).fields]


def entity_schema(entity: str) -> T.StructType:
    try:
        return ENTITY_SCHEMAS[entity]
    except KeyError:
        raise ValueError(f"unknown entity {entity!r}; expected one of {sorted(ENTITY_SCHEMAS)}") from None


def _change(value_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("operation", T.StringType()),
            T.StructField("newValue", value_type),
            T.StructField("oldValue", value_type),
        ]
    )


TITLE_LINE = T.StructType(
    [
        T.StructField("contractTitleLineType", T.StringType()),
        T.StructField("contractTitleLine", T.StringType()),
    ]
)
TAX_ID = T.StructType([T.StructField("taxIdType", T.StringType()), T.StructField("taxId", T.StringType())])
ADDRESS = T.StructType(
    [
        T.StructField("addressLine1", T.StringType()),
        T.StructField("addressLine2", T.StringType()),
        T.StructField("addressCity", T.StringType()),
        T.StructField("addressPostalCode", T.StringType()),
        T.StructField("addressCountry", T.StringType()),
        T.StructField("addressStartDate", T.DateType()),
    ]
)
PARTY_RELATION = T.StructType(
    [
        T.StructField("partyIdentifier", _change(T.StringType())),
        T.StructField("partyRelationshipType", _change(T.StringType())),
        T.StructField("partyRelationStartDateTime", _change(T.TimestampType())),
        T.StructField("partyAddress", _change(ADDRESS)),
    ]
)
EVENT_HEADER = T.StructType(
    [
        T.StructField("eventIdentifier", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("majorSchemaVersion", T.IntegerType()),
        T.StructField("minorSchemaVersion", T.IntegerType()),
        T.StructField("eventDateTime", T.StringType()),
    ]
)
EVENT_KEY = T.StructType([T.StructField("keyField", T.StringType()), T.StructField("keyValue", T.StringType())])
CONTRACT_PAYLOAD = T.StructType(
    [
        T.StructField("contractIdentifier", _change(T.StringType())),
        T.StructField("sourceSystemIdentifier", _change(T.StringType())),
        T.StructField("contractStartDateTime", _change(T.TimestampType())),
        T.StructField("contractTitle", _change(T.ArrayType(TITLE_LINE))),
        T.StructField("taxIdentifier", _change(TAX_ID)),
        T.StructField("contractBranchCode", _change(T.StringType())),
        T.StructField("contractCountry", _change(T.StringType())),
        T.StructField("partyRelations", T.ArrayType(PARTY_RELATION)),
    ]
)
# The nested schema of one account event as it is published.
CONTRACT_EVENT = T.StructType(
    [
        T.StructField("eventHeader", EVENT_HEADER),
        T.StructField("keys", T.ArrayType(EVENT_KEY)),
        T.StructField("payload", CONTRACT_PAYLOAD),
    ]
)
