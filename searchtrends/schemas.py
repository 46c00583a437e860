"""Fixed schemas of the inputs and outputs.  Nothing is ever inferred."""

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# The ten text fields of the ';'-separated click export, in file order.
CLICK_FIELDS = ["user", "sku", "category", "query", "click_time", "query_time",
                "city", "country", "location", "time_spent"]

CLICK_CSV = _s(*[(c, StringType()) for c in CLICK_FIELDS])

SEARCH_CLICKS = _s(("click_id", LongType()),
                   *[(c, StringType()) for c in CLICK_FIELDS],
                   ("received_at", TimestampType()))

CLICK_EXPORT_LINES = _s(("file_name", StringType()), ("line_no", LongType()),
                        ("line", StringType()))

SOCIAL_POSTS = _s(("post_id", LongType()), ("author_id", LongType()),
                  ("created_at", TimestampType()), ("received_at", TimestampType()),
                  ("lang", StringType()), ("text", StringType()))

SENTIMENT_LABELS = _s(("post_id", LongType()), ("annotator", StringType()),
                      ("label", StringType()), ("labeled_at", TimestampType()))

SENTIMENT_LEXICON = _s(("term", StringType()), ("weight", IntegerType()))

SPEND_LINES = _s(("line_id", LongType()), ("line", StringType()))

SEARCH_LOG = _s(("entry_id", LongType()), ("user_id", LongType()), ("query", StringType()),
                ("is_click", BooleanType()), ("happened_at", TimestampType()))

# Normalised click as stored in the day-partitioned archive.  date_partition is
# text: the first ten characters of click_time, never parsed as a date.
ARCHIVE = _s(("click_id", LongType()), ("query", StringType()),
             ("click_time", StringType()), ("time_spent", StringType()),
             ("date_partition", StringType()))

TABLES = {
    "search_clicks": SEARCH_CLICKS,
    "click_export_lines": CLICK_EXPORT_LINES,
    "social_posts": SOCIAL_POSTS,
    "sentiment_labels": SENTIMENT_LABELS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "spend_lines": SPEND_LINES,
    "search_log": SEARCH_LOG,
}
