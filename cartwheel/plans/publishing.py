"""Publish historical shop activity to topics and replay stored events."""

from pyspark.sql import DataFrame

from cartwheel.operators.envelope import activity_to_messages, encode_events
from cartwheel.operators.parsing import filter_subscribed
from cartwheel.schema import EVENT, ITEM_TOPICS
from cartwheel.sources.topics import Topics


def send_activity(activity: DataFrame, topics: Topics) -> None:
    """Publish each flat shop activity row to the topic named after its event type."""
    topics.publish(activity_to_messages(activity))


def replay_raw(raw: DataFrame, topics: Topics, pattern: str = ITEM_TOPICS) -> None:
    """Replay raw rows to their topics unchanged, to rebuild a consumer after the log has expired.

    All-null rows produced by malformed messages are skipped.
    """
    events = filter_subscribed(raw, pattern).dropna(how="all", subset=EVENT.names)
    topics.publish(encode_events(events))
