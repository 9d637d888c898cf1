"""A workspace: the folder in which runs keep what they add to landed tables.

Landed tables are snapshots that jobs must not change, and may be far too
large to copy.  A workspace therefore reads the landed topic, target and
cursors where they lie and writes only new messages, new rows, new cursor
commits, quarantined messages and checkpoints to its own folder.  Opened again
on the same folder, it carries on where the last run stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.snapshot import Snapshot
from feedmill.session import new_run_dir
from feedmill.sources.cursor_state import CursorState
from feedmill.sources.target import JdbcTarget
from feedmill.sources.topic import FileTopic
from feedmill.sources.versions import Quarantine, VersionedTarget


@dataclass(frozen=True)
class Workspace:
    spark: SparkSession
    root: str
    topic: FileTopic
    target: VersionedTarget | JdbcTarget
    cursors: CursorState
    quarantined: Quarantine

    def checkpoint(self, name: str = "load") -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def quarantine(self) -> str:
        """Folder in which loads put the messages that they reject."""
        return self.quarantined.folder(self.spark)


def open_workspace(snapshot: Snapshot, root: str) -> Workspace:
    """The workspace in the folder ``root``, over the landed tables."""
    return Workspace(
        snapshot.spark,
        root,
        FileTopic(f"{root}/topic", landed=snapshot.path("topic_messages")),
        VersionedTarget(f"{root}/target", landed=snapshot.path("stored_posts")),
        CursorState(f"{root}/cursors", landed=snapshot.path("cursors")),
        Quarantine(f"{root}/quarantine", landed=snapshot.path("quarantined_messages")),
    )


def fresh_workspace(snapshot: Snapshot, label: str) -> Workspace:
    """A workspace in a folder that no other run uses."""
    return open_workspace(snapshot, new_run_dir(snapshot.spark, label))


def with_messages(ws: Workspace, messages: DataFrame, segment_size: int | None = None) -> Workspace:
    """The workspace with a topic of its own that holds only ``messages``.

    ``segment_size`` caps messages per topic file.
    """
    topic = FileTopic(f"{ws.root}/topic")
    topic.write(messages, segment_size)
    return replace(ws, topic=topic)
