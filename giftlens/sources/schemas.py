"""Fixed schemas of the input feeds and lookup tables.

Readers apply these instead of inferring, so a drifted or partly written file
fails loudly and every job sees the same types (times are zone-less UTC).
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


NFT_EVENTS = _schema(
    ("tx_hash", StringType()),
    ("type", StringType()),
    ("block_time", TimestampNTZType()),
    ("collection_address", StringType()),
    ("nft_id", StringType()),
    ("owner_address", StringType()),
    ("prev_owner", StringType()),
    ("price_nano", LongType()),
    ("ingested_at", TimestampNTZType()),
)

MESSAGES = _schema(
    ("msg_hash", StringType()),
    ("tx_hash", StringType()),
    ("source", StringType()),
    ("destination", StringType()),
    ("created_at", TimestampNTZType()),
    ("code_hash", StringType()),
)

NFT_METADATA = _schema(
    ("nft_id", StringType()),
    ("collection_address", StringType()),
    ("item_index", LongType()),
    ("name", StringType()),
    ("content_json", StringType()),
    ("updated_at", TimestampNTZType()),
)

GIFT_COLLECTIONS = _schema(
    ("col_address", StringType()),
    ("name", StringType()),
    ("added_at", TimestampNTZType()),
)

MARKETPLACE_ADDRESSES = _schema(
    ("label", StringType()),
    ("address", StringType()),
    ("code_hash", StringType()),
)

ADDRESS_LABELS = _schema(
    ("address", StringType()),
    ("label_type", StringType()),
    ("namespace", StringType()),
)

COIN_RATES = _schema(
    ("rate_day", DateType()),
    ("currency", StringType()),
    ("rate", DoubleType()),
)

COIN_TRANSFERS = _schema(
    ("transfer_id", LongType()),
    ("tx_hash", StringType()),
    ("source", StringType()),
    ("destination", StringType()),
    ("value_nano", LongType()),
    ("created_at", TimestampNTZType()),
)

FEE_ACCOUNTS = _schema(
    ("address", StringType()),
    ("kind", StringType()),
    ("owner", StringType()),
)

SCHEMAS = {
    "nft_events": NFT_EVENTS,
    "messages": MESSAGES,
    "nft_metadata": NFT_METADATA,
    "gift_collections": GIFT_COLLECTIONS,
    "marketplace_addresses": MARKETPLACE_ADDRESSES,
    "address_labels": ADDRESS_LABELS,
    "coin_rates": COIN_RATES,
    "coin_transfers": COIN_TRANSFERS,
    "fee_accounts": FEE_ACCOUNTS,
}

# Columns that identify one token event: two rows equal in all of these are the
# same event delivered twice, whatever their ingestion time.
EVENT_IDENTITY = [
    "tx_hash",
    "type",
    "block_time",
    "collection_address",
    "nft_id",
    "owner_address",
    "prev_owner",
    "price_nano",
]
