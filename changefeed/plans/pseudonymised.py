"""A copy of the account events for tests and analysis, without readable personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.functions.pseudonyms import token_lists, tokens
from changefeed.operators.accounts import contract_events, filter_active, nested_accounts, wrapped_documents
from changefeed.plans.account_events import events_to_messages
from changefeed.sinks.kafka import KafkaTopic, Writer, publish, write_to_topic

# Columns whose values are replaced by tokens, and those that are left out of the events.
IDENTIFYING = ("account_id", "party_id", "tax_id", "legal_title_1", "legal_title_2")
LEFT_OUT = ("address_line_1", "address_line_2", "postal_code")


def _without_streets(feed: DataFrame) -> DataFrame:
    return feed.select(*[F.lit(None).cast("string").alias(c) if c in LEFT_OUT else F.col(c) for c in feed.columns])


def pseudonymised(feed: DataFrame, secret: str) -> DataFrame:
    """The rows of a feed with tokens for ids and names, and nulls for streets and postal codes.

    The parties in a column ``partyRelations`` get tokens too, and are sorted by them, since
    the order of the ids would tell something about these.

    Ids still match across rows and feeds. Null ids and names stay null; "" has a token too.
    """
    token = tokens(secret)
    feed = _without_streets(feed)
    replaced = feed.withColumns({c: token(c) for c in IDENTIFYING if c in feed.columns})
    if "partyRelations" not in feed.columns:
        return replaced
    replaced = replaced.withColumn("_parties", token_lists(secret)(F.col("partyRelations.party_id")))
    paired = F.transform(F.arrays_zip("partyRelations", "_parties"), lambda pair: pair["partyRelations"].withField("party_id", pair["_parties"]))
    return replaced.withColumn("partyRelations", F.sort_array(paired)).select(*feed.columns)


def publish_pseudonymised_events(
    accounts: DataFrame,
    relations: DataFrame,
    addresses: DataFrame,
    secret: str,
    topic: KafkaTopic,
    api_key: str | None = None,
    api_secret: str | None = None,
    *,
    event_type: str,
    write: Writer = write_to_topic,
) -> None:
    """Publish one event for each active account, like the event job, with tokens instead of ids and names.

    Tokens take the values' place once accounts and relations have met, so the joins shuffle
    the short values and not the tokens, which don't compress. Whoever knows ``secret`` can test guesses of a
    value, so keep it out of logs and settings, and use the same one where events of
    several runs must match.
    """
    nested = nested_accounts(filter_active(accounts), relations, _without_streets(addresses))
    events = contract_events(wrapped_documents(pseudonymised(nested, secret)), event_type)
    publish(events_to_messages(events), topic, api_key, api_secret, write=write)
