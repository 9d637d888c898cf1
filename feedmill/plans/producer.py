"""The producer run: publish each enabled feed's new posts, then move the cursors.

The run's records are pinned once, so the publish, the count and the cursor
commit all see the same rows.  Publishing comes first and the commit only
after it succeeded: a failure in between leaves the cursors where they were,
and the retry publishes the same records again, which the load's
insert-if-absent step absorbs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedmill import settings
from feedmill.operators import cursors as cur
from feedmill.operators import listings
from feedmill.session import pin

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProducerRun:
    """What one run did: its records, the messages published and per-feed counts."""

    records: DataFrame
    messages: DataFrame | None
    counts: DataFrame
    committed: bool


def publish_new_posts(
    submissions: DataFrame,
    feeds: DataFrame,
    cursor_state,
    topic,
    commit: bool = True,
    from_start: bool = False,
    default_limit: int = settings.DEFAULT_FETCH_LIMIT,
    base_url: str = settings.BASE_URL,
    placeholder: str = settings.AUTHOR_PLACEHOLDER,
) -> ProducerRun:
    """One producer run over landed listings.

    ``from_start`` treats every cursor as the initial one (a backfill); the
    commit still appends, and since the greatest commit wins a cursor never
    falls.  ``commit=False`` publishes without moving the cursors.
    """
    spark = submissions.sparkSession
    saved = cursor_state.read(spark)
    if from_start:
        saved = saved.limit(0)
    records = pin(listings.run_records(submissions, feeds, saved, default_limit, settings.INITIAL_CURSOR, base_url, placeholder))
    counts = cur.batch_count(records, feeds, default_limit)
    for row in counts.collect():  # one row per enabled feed
        log.info("publishing %s", row.asDict())
    if records.isEmpty():
        return ProducerRun(records, None, counts, False)
    messages = topic.publish(records)
    if commit:
        cursor_state.commit(cur.high_water_mark(records))
    return ProducerRun(records, messages, counts, commit)
