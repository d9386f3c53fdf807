"""The account change event: banking feeds mapped onto the generic operators.

An account (a *contract* in the event) becomes one document holding its change
records and, nested inside, every relation of the account with the party's address.
Field names and their order are the wire format consumers rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.functions.records import change_record, nest_columns, tagged_lines
from changefeed.operators.events import event_envelope, event_header, event_keys, event_payload
from changefeed.operators.nesting import collect_children, lookup_left_join, nest_children

# Tags of the two legal title lines of a contract.
TITLE_TAGS = ("lgl_ttl_ln_1", "lgl_ttl_ln_2")

# Address columns and their names inside the event, in order.
ADDRESS_FIELDS = {
    "addressLine1": "address_line_1",
    "addressLine2": "address_line_2",
    "addressCity": "city",
    "addressPostalCode": "postal_code",
    "addressCountry": "country_of_address",
    "addressStartDate": "address_start_date",
}

# The six account attributes of the payload, in order, after contractIdentifier.
ACCOUNT_ATTRIBUTES = (
    "sourceSystemIdentifier",
    "contractStartDateTime",
    "contractTitle",
    "taxIdentifier",
    "contractBranchCode",
    "contractCountry",
)
KEY_FIELD = "contractIdentifier"
# Account columns the six attributes are built from.
RAW_ACCOUNT_FIELDS = (
    "source_sys", "account_start_date", "legal_title_1", "legal_title_2", "tax_id_type", "tax_id",
    "branch_code", "country",
)
# Raw columns of a relation element, in sort order, before they are wrapped.
RAW_RELATION_FIELDS = ("party_id", "relation_type", "relation_start_date", "address")


def filter_active(accounts: DataFrame) -> DataFrame:
    """Accounts rows whose ``active_ind`` is 1; 0 and null are dropped."""
    return accounts.where(F.col("active_ind") == 1)


def active_count(accounts: DataFrame) -> DataFrame:
    """One row, ``active``: the number of accounts rows with ``active_ind`` 1."""
    return accounts.agg(F.count(F.when(F.col("active_ind") == 1, True)).alias("active"))


def contract_title() -> Column:
    """The legal titles as tagged lines, skipping null titles."""
    return tagged_lines(
        [(TITLE_TAGS[0], "legal_title_1"), (TITLE_TAGS[1], "legal_title_2")],
        "contractTitleLineType",
        "contractTitleLine",
    )


def tax_identifier() -> Column:
    return nest_columns({"taxIdType": "tax_id_type", "taxId": "tax_id"})


def address_value() -> Column:
    """The six address columns as one struct; all null gives a struct of nulls, not null."""
    return nest_columns(ADDRESS_FIELDS)


def account_attribute_columns() -> list[Column]:
    """The six account change records, aliased with their payload names."""
    return [
        change_record("source_sys").alias("sourceSystemIdentifier"),
        change_record("account_start_date").alias("contractStartDateTime"),
        change_record(contract_title()).alias("contractTitle"),
        change_record(tax_identifier()).alias("taxIdentifier"),
        change_record("branch_code").alias("contractBranchCode"),
        change_record("country").alias("contractCountry"),
    ]


def account_changes(accounts: DataFrame) -> DataFrame:
    """``account_id`` plus the six account attributes as insert change records."""
    return accounts.select("account_id", *account_attribute_columns())


def address_changes(addresses: DataFrame) -> DataFrame:
    """``party_id`` plus the whole address as one insert change record."""
    return addresses.select("party_id", change_record(address_value()).alias("partyAddress"))


def relation_changes(relations: DataFrame) -> DataFrame:
    """Both ids plus change records of the party, its role and its start time."""
    return relations.select(
        "account_id",
        "party_id",
        change_record("party_id").alias("partyIdentifier"),
        change_record("relation_type").alias("partyRelationshipType"),
        change_record("relation_start_date").alias("partyRelationStartDateTime"),
    )


def relations_with_address(
    relations: DataFrame, addresses: DataFrame, by: tuple[str, ...] = (), hot_parties: DataFrame | None = None
) -> DataFrame:
    """Each relation with its party's address, as raw columns (no change records).

    ``address`` is the nested address struct, null when the party has no address row.
    ``by`` adds columns both sides must also share, such as the delivery day.
    """
    lookup = addresses.select("party_id", *by, address_value().alias("address"))
    rel = relations.select("account_id", "party_id", *by, "relation_type", "relation_start_date")
    return lookup_left_join(rel, lookup, ["party_id", *by], hot_parties)


def party_relation(element: Column) -> Column:
    """A raw relation element turned into its four change records."""
    return F.struct(
        change_record(element["party_id"]).alias("partyIdentifier"),
        change_record(element["relation_type"]).alias("partyRelationshipType"),
        change_record(element["relation_start_date"]).alias("partyRelationStartDateTime"),
        F.when(element["address"].isNotNull(), change_record(element["address"])).alias("partyAddress"),
    )


def party_relations(relations: DataFrame, addresses: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``account_id`` of relations with ``partyRelations``, the array of its relations.

    Raw values are collected and wrapped after the shuffle, so the constant parts of the
    change records never travel. Elements are sorted on (party, role, start, address),
    which gives the same array on every run. With ``by`` (e.g. the delivery day) the
    address lookup and the grouping also match on those columns.
    """
    joined = relations_with_address(relations, addresses, by)
    return collect_children(
        joined, ["account_id", *by], RAW_RELATION_FIELDS, "partyRelations", finish=party_relation
    )


def nested_accounts(
    accounts: DataFrame,
    relations: DataFrame,
    addresses: DataFrame,
    keep: tuple[str, ...] = (),
    by: tuple[str, ...] = (),
    distinct_accounts: bool = False,
    hot_parties: DataFrame | None = None,
) -> DataFrame:
    """The raw columns of each accounts row, with its raw relations as ``partyRelations``.

    ``distinct_accounts`` says that no id has more than one accounts row. ``hot_parties``
    are those on very many relations (``skew.hot_keys``), if they are known.
    """
    docs = accounts.select("account_id", *by, *keep, *RAW_ACCOUNT_FIELDS)
    joined = relations_with_address(relations, addresses, by, hot_parties)
    return nest_children(docs, joined, "account_id", RAW_RELATION_FIELDS, "partyRelations", by=by, distinct_parents=distinct_accounts)


def wrapped_documents(nested: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``nested_accounts`` with change records in place of the raw values."""
    return nested.select("account_id", *keep, *account_attribute_columns(), F.transform("partyRelations", party_relation).alias("partyRelations"))


def contract_documents(
    accounts: DataFrame,
    relations: DataFrame,
    addresses: DataFrame,
    keep: tuple[str, ...] = (),
    by: tuple[str, ...] = (),
    **known,
) -> DataFrame:
    """One document per accounts row: its id, any ``keep`` columns, six change records
    and ``partyRelations``.

    ``partyRelations`` is null (not empty) for an account without relations and for a
    null id. Relations of unknown accounts are dropped. Repeated account rows each get
    the same array. With ``by`` (e.g. the delivery day) relations and addresses must
    also share those columns with the account row. ``known`` are the last two arguments of
    ``nested_accounts``.
    """
    # Raw account columns travel through the join; the change records are built after
    # it, in the final (parallel) projection, so their constant parts are never shuffled.
    return wrapped_documents(nested_accounts(accounts, relations, addresses, keep, by, **known), (*by, *keep))


def contract_payload() -> Column:
    return event_payload(
        [change_record("account_id").alias(KEY_FIELD), *[F.col(c) for c in ACCOUNT_ATTRIBUTES], F.col("partyRelations")]
    )


def contract_keys() -> Column:
    return event_keys([(KEY_FIELD, "account_id")])


def contract_events(
    docs: DataFrame,
    event_type: str,
    event_id: Column | None = None,
    event_time: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``account_id`` and any ``keep`` columns plus ``(eventHeader, keys, payload)`` per contract document."""
    return event_envelope(
        docs,
        event_header(event_type, event_id, event_time),
        contract_keys(),
        contract_payload(),
        keep=["account_id", *keep],
    )
