"""Apply change events to the version history of a single natural key. Runs inside Spark tasks."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from datetime import datetime
from heapq import heappop, heappush
from itertools import chain, repeat
from operator import itemgetter

from servery.functions.calendar import OPEN_END
from servery.operators.replay_task import pickle_module_by_value

pickle_module_by_value(__name__)

# Tracking columns added during a merge, mapped to their initial values for existing versions.
TRACKING_COLUMNS = {
    "is_new": "false",
    "inserted_by": "CAST(NULL AS bigint)",
    "ended_by": "CAST(NULL AS bigint)",
    "stored_from": "from_date",
    "vanished": "false",
}
# For a compacted event and its outcome, `after` is the exclusive lower bound of the event range it covers.
OUTCOME_SCHEMA = "seq bigint, after bigint, outcome string, reached bigint"

_start = itemgetter("from_date")


class KeyHistory:
    """Version history of one key, organized into tracks: time-ordered lists of non-overlapping versions.

    There is usually one track per price variant, so a point-in-time lookup is a binary search regardless
    of history length. Tracks ending in an open version are indexed by that version's natural key, and the
    rest are kept in a min-heap ordered by end date, so only back-dated updates scan every track.
    """

    def __init__(
        self,
        versions: list[dict],
        *,
        columns: Sequence[str],
        natural_key: Sequence[str],
        key_fields: Sequence[str],
        back_dated: bool,
        skips_unchanged: bool,
    ):
        self._columns = columns
        self._natural_key = natural_key
        self._key_fields = key_fields
        self._back_dated = back_dated
        self._skips_unchanged = skips_unchanged
        self._tracks: list[list[dict]] = []
        self._open: dict[tuple, set[int]] = {}
        self._free: list[tuple[datetime, int]] = []
        self._never_valid: list[dict] = []
        self._closed_until: dict = {}
        for version in sorted(versions, key=_start):
            self._add(version)

    def rows(self) -> Iterator[dict]:
        return chain(self._never_valid, *self._tracks)

    def apply(self, event: dict) -> dict:
        handler = self._insert if event["action"] == "INSERT" else self._change
        outcome, match_count = (
            handler(event) if event["has_parents"] else ("no_parent", 0)
        )
        return {
            "seq": event["seq"],
            "after": event.get("after"),
            "outcome": outcome,
            "reached": match_count,
        }

    def _insert(self, event: dict) -> tuple[str, int]:
        event_time = event["event_time"]
        key = self._key(event)
        if (
            OPEN_END if key in self._open else self._closed_until.get(key, event_time)
        ) > event_time:
            return "duplicate", 0
        row = {column: event[column] for column in ("member_id", *self._columns)}
        self._add(
            row
            | _new_version_fields(event)
            | {"end_date": OPEN_END, "inserted_by": event["seq"]}
        )
        return "applied", 1

    def _change(self, event: dict) -> tuple[str, int]:
        event_time = event["event_time"]
        key = self._key(event, "key_")
        candidate_ids = (
            chain(*self._open.values()) if None in key else self._open.get(key, ())
        )
        open_ids = [
            track_id
            for track_id in candidate_ids
            if self._matches(self._tracks[track_id][-1], event)
        ]
        match_count = 0
        for track_id in (
            range(len(self._tracks))
            if self._back_dated and event["action"] == "UPDATE"
            else open_ids
        ):
            track = self._tracks[track_id]
            index = bisect_right(track, event_time, key=_start) - 1
            if index >= 0 and self._reaches(event, track[index]):
                self._splice(track_id, index, event)
                match_count += 1
        return (
            "applied" if match_count else "late" if open_ids else "no_match"
        ), match_count

    def _reaches(self, event: dict, version: dict) -> bool:
        """Return whether an event applies to a version, which must start at or before the event time."""
        if self._back_dated and event["action"] == "UPDATE":
            return event["event_time"] < version["end_date"] and self._matches(
                version, event
            )
        return version["end_date"] == OPEN_END

    def _splice(self, track_id: int, index: int, event: dict) -> None:
        track = self._tracks[track_id]
        key = self._key(track[index])
        was_open = track[index]["end_date"] == OPEN_END
        track[index : index + 1] = self._cut(track[index], event)
        if was_open:
            self._open[key].remove(track_id)
            if not self._open[key]:
                del self._open[key]
            self._file(track_id)

    def _cut(self, version: dict, event: dict) -> list[dict]:
        """Split a version at the event time, returning any earlier part and, for an UPDATE, the updated copy."""
        event_time, successors = event["event_time"], []
        if event["action"] == "UPDATE":
            # A compacted event records when each column was set. Skip assignments that predate this version.
            assignments = zip(
                event["named"], event.get("named_at") or repeat(event_time)
            )
            updated = version | {
                column: event[column]
                for column, set_at in assignments
                if set_at >= _start(version)
            }
            if self._skips_unchanged and updated == version:
                return [version]
            successors.append(updated | _new_version_fields(event))
        version.update(end_date=event_time, ended_by=event["seq"])
        if _start(version) < event_time:
            self._note_closed(version)
            return [version, *successors]
        if not successors:
            # Keep it in the output, since child dimension events may have referenced it while it existed.
            self._never_valid.append(version | {"vanished": True})
        return successors

    def _add(self, version: dict) -> None:
        if version["end_date"] != OPEN_END:
            self._note_closed(version)
            if version["end_date"] <= _start(version):
                self._never_valid.append(version)
                return
        if self._free and self._free[0][0] <= _start(version):
            _, track_id = heappop(self._free)
        else:
            track_id = len(self._tracks)
            self._tracks.append([])
        self._tracks[track_id].append(version)
        self._file(track_id)

    def _file(self, track_id: int) -> None:
        track = self._tracks[track_id]
        end_date = track[-1]["end_date"] if track else datetime.min
        if end_date == OPEN_END:
            self._open.setdefault(self._key(track[-1]), set()).add(track_id)
        else:
            heappush(self._free, (end_date, track_id))

    def _note_closed(self, version: dict) -> None:
        key = self._key(version)
        end_date = version["end_date"]
        self._closed_until[key] = max(end_date, self._closed_until.get(key, end_date))

    def _key(self, row: dict, prefix: str = "") -> tuple:
        return tuple(row[prefix + field] for field in self._natural_key)

    def _matches(self, version: dict, event: dict) -> bool:
        return all(
            event[f"key_{field}"] in (None, version[field])
            for field in self._key_fields
        )


def _new_version_fields(event: dict) -> dict:
    return {
        "from_date": event["event_time"],
        "seq": event["seq"],
        "is_new": True,
        "vanished": False,
    }
