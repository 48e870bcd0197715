"""Declared schemas of the stored tables, the landed service responses and the outboxes.

Every read goes through one of these, so a landed file with a drifting shape fails loudly at
the scan instead of silently changing a query's answer.
"""

from __future__ import annotations

POSTS = (
    "id BIGINT, post_url STRING, post_name STRING, last_scraped_at TIMESTAMP_NTZ, scrape_count INT, "
    "total_reactions INT, text STRING, post_type STRING, comments INT, reposts INT, "
    "reshared_post_url STRING, reshared_post_total_reactions INT, media_type STRING, media_url STRING, "
    "article_url STRING, article_title STRING, duration FLOAT, mime_type STRING, thumbnail STRING, "
    "video_url STRING, image_url STRING, enriched BOOLEAN, enriched_time TIMESTAMP_NTZ, sponsored INT, "
    "time_to_create INT, sentiment STRING, target_audience STRING, video_type STRING"
)

SCRAPES = (
    "id BIGINT, post_url STRING, ran_at TIMESTAMP_NTZ, reactions_count INT, cost FLOAT, status STRING"
)

ENGAGERS = (
    "id BIGINT, scrape_id BIGINT, linkedin_url STRING, name STRING, headline STRING, "
    "engagement_type STRING, post_url STRING, pushed_to_hubspot BOOLEAN"
)

CONTACTS = (
    "vid BIGINT, hs_linkedin_url STRING, company STRING, jobtitle STRING, engager_audience STRING, "
    "engager_bucketed_position STRING"
)

LEGACY_ENGAGERS = (
    "id BIGINT, linkedin_url STRING, name STRING, headline STRING, engagement_type STRING, "
    "post_url STRING, company STRING, title STRING, engager_audience STRING, "
    "engager_bucketed_position STRING"
)

REACTION_ITEM = (
    "STRUCT<reaction_type: STRING, "
    "reactor: STRUCT<profile_url: STRING, name: STRING, headline: STRING, "
    "profile_pictures: MAP<STRING, STRING>>, "
    "_metadata: STRUCT<post_url: STRING, total_reactions: STRING>>"
)

REACTION_PAGES = (
    "batch_id BIGINT, requested_url STRING, page_number INT, status STRING, fetched_at TIMESTAMP_NTZ, "
    f"items ARRAY<{REACTION_ITEM}>"
)

MEDIA_ENTRY = (
    "STRUCT<type: STRING, duration: DOUBLE, mime_type: STRING, thumbnail: STRING, "
    "video_url: STRING, url: STRING>"
)

POST_DETAIL_ITEM = f"STRUCT<post: STRUCT<url: STRING>, media: ARRAY<{MEDIA_ENTRY}>>"

POST_DETAILS = (
    "requested_url STRING, status STRING, fetched_at TIMESTAMP_NTZ, "
    f"items ARRAY<{POST_DETAIL_ITEM}>, items_text STRING"
)

PROFILE_ITEM = (
    "STRUCT<basic_info: STRUCT<current_company: STRING, headline: STRING>, "
    "experience: ARRAY<STRUCT<title: STRING, company: STRING, is_current: BOOLEAN>>>"
)

PROFILES = f"requested_url STRING, status STRING, fetched_at TIMESTAMP_NTZ, items ARRAY<{PROFILE_ITEM}>"

CONTACT_PAGES = (
    "snapshot_id BIGINT, page_number INT, status_code INT, "
    "body STRUCT<contacts: ARRAY<STRUCT<vid: BIGINT, properties: MAP<STRING, STRUCT<value: STRING>>>>, "
    "`vid-offset`: BIGINT, `has-more`: BOOLEAN>"
)

CURSOR_CONTACT_PAGES = (
    "snapshot_id BIGINT, request_after STRING, status_code INT, "
    "body STRUCT<results: ARRAY<STRUCT<id: STRING, properties: MAP<STRING, STRING>>>, "
    "paging: STRUCT<next: STRUCT<after: STRING>>>"
)

CLASSIFIER_RESPONSES = "context STRING, response STRING, status STRING, responded_at TIMESTAMP_NTZ"

POST_SUBMISSIONS = (
    "submitted_at TIMESTAMP_NTZ, post_url STRING, post_name STRING, sponsored INT, "
    "time_to_create INT, sentiment STRING, target_audience STRING, video_type STRING"
)

CONTACT_PATCHES = "vid BIGINT, sent_at TIMESTAMP_NTZ, status_code INT, properties MAP<STRING, STRING>"

OUTBOX = "request_key STRING, action STRING, vid BIGINT, properties MAP<STRING, STRING>"

TABLES: dict[str, str] = {
    "posts": POSTS,
    "scrapes": SCRAPES,
    "engagers": ENGAGERS,
    "contacts": CONTACTS,
    "legacy_engagers": LEGACY_ENGAGERS,
    "reaction_pages": REACTION_PAGES,
    "post_details": POST_DETAILS,
    "profiles": PROFILES,
    "contact_pages": CONTACT_PAGES,
    "cursor_contact_pages": CURSOR_CONTACT_PAGES,
    "classifier_responses": CLASSIFIER_RESPONSES,
    "post_submissions": POST_SUBMISSIONS,
    "contact_patches": CONTACT_PATCHES,
}

# The CRM contact properties the jobs read and write, in their stored order.
CONTACT_PROPERTIES = (
    "hs_linkedin_url",
    "company",
    "jobtitle",
    "engager_audience",
    "engager_bucketed_position",
)

# Media columns of posts that the media job overwrites.
MEDIA_COLUMNS = ("media_type", "duration", "mime_type", "thumbnail", "video_url", "image_url")

# Hand-set marketing labels of posts.
LABEL_COLUMNS = ("sponsored", "time_to_create", "sentiment", "target_audience", "video_type")

