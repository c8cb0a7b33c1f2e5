"""Column layouts of the stored tables and of the inputs the engine reads."""

ASSETS_DDL = "crypto_id INT, symbol STRING, name STRING, created_at TIMESTAMP, is_active BOOLEAN"

NEWS_DDL = (
    "id BIGINT, crypto_id INT, fetch_date TIMESTAMP, article_id STRING, url STRING, "
    "headline STRING, content STRING, sentiment_score DECIMAL(5,4), author STRING, "
    "read_count INT, published_date TIMESTAMP, created_at TIMESTAMP"
)

SOCIAL_DDL = (
    "id BIGINT, crypto_id INT, fetch_date TIMESTAMP, post_id STRING, subreddit STRING, "
    "url STRING, title STRING, content STRING, score INT, comment_count INT, "
    "sentiment_score DECIMAL(5,4), is_post BOOLEAN, author STRING, created_at TIMESTAMP"
)

METRICS_DDL = (
    "id BIGINT, crypto_id INT, calculation_time TIMESTAMP, "
    "time_window INTERVAL DAY TO SECOND, news_count BIGINT, social_count BIGINT, "
    "avg_news_sentiment DOUBLE, avg_social_sentiment DOUBLE, total_comments BIGINT, "
    "total_score BIGINT, start_time TIMESTAMP, end_time TIMESTAMP"
)

HOURLY_DDL = (
    "crypto_id INT, hour TIMESTAMP, news_count BIGINT, social_count BIGINT, news_scored BIGINT, "
    "social_scored BIGINT, news_sentiment DECIMAL(20,4), social_sentiment DECIMAL(20,4), "
    "total_comments BIGINT, total_score BIGINT"
)

REJECTS_DDL = "topic STRING, partition INT, offset BIGINT, pos INT, reason STRING"

# The page item that a stored row comes from; kept in the files beside the table's own columns.
ITEM_DDL = "topic STRING, partition INT, offset BIGINT, pos INT"

# Broker record layout, the same as Spark's Kafka source, so files can stand in for a broker.
RECORD_DDL = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"

CRAWL_ASSETS_DDL = "cryptocurrencies ARRAY<STRUCT<name: STRING, symbol: STRING, id: INT>>"
CRAWL_SOURCES_DDL = "name STRING, url STRING"
LEXICON_DDL = "token STRING, valence DOUBLE"
RESPONSES_DDL = "request_url STRING, fetched_at TIMESTAMP, status INT, body STRING"



def column_names(ddl: str) -> list[str]:
    """Column names of a DDL string (commas inside type parameters are skipped)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names


NEWS_COLUMNS = column_names(NEWS_DDL)
SOCIAL_COLUMNS = column_names(SOCIAL_DDL)
METRICS_COLUMNS = column_names(METRICS_DDL)

# Maximum lengths of the stored text columns, in characters.
NEWS_LIMITS = {"article_id": 500, "author": 500, "url": 255}
SOCIAL_LIMITS = {"post_id": 100, "author": 100, "subreddit": 50, "url": 255}
