"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps every job's plan stable,
lets Spark prune nested columns down to the leaf paths a query touches, and turns absent
columns into NULLs instead of errors.
"""

from pyspark.sql import types as T

IDENTITY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("primary", T.BooleanType()),
])

IDENTITY_MAP = T.MapType(T.StringType(), T.ArrayType(IDENTITY))

EXPERIENCE_EVENTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("identityMap", IDENTITY_MAP),
    T.StructField("web", T.StructType([
        T.StructField("webReferrer", T.StructType([T.StructField("URL", T.StringType())])),
        T.StructField("webPageDetails", T.StructType([T.StructField("name", T.StringType())])),
    ])),
    T.StructField("placeContext", T.StructType([
        T.StructField("geo", T.StructType([T.StructField("countryCode", T.StringType())])),
    ])),
    T.StructField("device", T.StructType([T.StructField("type", T.StringType())])),
    T.StructField("environment", T.StructType([
        T.StructField("browserDetails", T.StructType([T.StructField("userAgent", T.StringType())])),
    ])),
    T.StructField("channel", T.StructType([T.StructField("typeAtSource", T.StringType())])),
    T.StructField("_myorg", T.StructType([
        T.StructField("eventName", T.StringType()),
        T.StructField("marketing", T.StructType([
            T.StructField("utmSource", T.StringType()),
            T.StructField("utmMedium", T.StringType()),
            T.StructField("utmCampaign", T.StringType()),
            T.StructField("utmContent", T.StringType()),
        ])),
    ])),
    T.StructField("_acp_year", T.IntegerType()),
])

PROFILE_SNAPSHOT = T.StructType([
    T.StructField("identityMap", IDENTITY_MAP),
    T.StructField("person", T.StructType([
        T.StructField("name", T.StructType([
            T.StructField("firstName", T.StringType()),
            T.StructField("lastName", T.StringType()),
        ])),
    ])),
    T.StructField("homeAddress", T.StructType([T.StructField("countryCode", T.StringType())])),
    T.StructField("_repo", T.StructType([
        T.StructField("createDate", T.TimestampType()),
        T.StructField("modifyDate", T.TimestampType()),
    ])),
])

FORM_INTERACTIONS = T.StructType([
    T.StructField("interaction_id", T.LongType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("ecid", T.StringType()),
    T.StructField("form_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("referrer_url", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

QUERY_LOG = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("sandbox", T.StringType()),
    T.StructField("submitted_by", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("template_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("sql_text", T.StringType()),
])

REMOTE_TEMPLATES = T.StructType([
    T.StructField("template_id", T.StringType()),
    T.StructField("sandbox", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

LOCAL_TEMPLATES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sandbox", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sql", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TABLES = {
    "experience_events": EXPERIENCE_EVENTS,
    "form_interactions": FORM_INTERACTIONS,
    "profile_snapshot_export": PROFILE_SNAPSHOT,
    "query_log": QUERY_LOG,
    "remote_templates": REMOTE_TEMPLATES,
    "local_templates": LOCAL_TEMPLATES,
}
