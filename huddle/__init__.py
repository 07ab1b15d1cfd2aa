"""huddle: Spark jobs for community-event analytics.

Raw tables about groups, members, events, venues and topics are loaded from
CSV, cleaned, deduplicated, sampled and aggregated into marts that are kept
current by keyed upserts, in batch or with Structured Streaming, and exported
as compressed CSV.
"""
