"""The one-hour rule for streamed alerts as a stateful processor.

Spark also starts a Python process of its own beside the driver for such processors,
and files added to the session don't reach it. The module therefore travels by value
and imports nothing of this package.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

KEY = ("supplierID", "type", "message")
HOUR = 3_600_000_000
#: ``last`` is the latest alert before ``times``; ``kinds`` says of each time whether it is history, sent or suppressed.
MESSAGES = "array<struct<supplierID:string,type:string,message:string,last:bigint,times:array<bigint>,kinds:array<int>>>"
HISTORY, SENT, SUPPRESSED = 0, 1, 2


def decide(last: int | None, events: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The (time, kind) events of one message in time order, each candidate sent or suppressed by those before it."""
    decided = []
    for t, kind in sorted(events):
        if kind != HISTORY:
            kind = SENT if last is None or t - last > HOUR else SUPPRESSED
        if kind != SUPPRESSED:
            last = t
        decided.append((t, kind))
    return decided


def message_of(row) -> tuple:
    return tuple(row[c] for c in KEY)


class OncePerHour(StatefulProcessor):
    """The suppression rule for the messages of one slot, over rows with their time ``t`` in microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("messages", f"messages {MESSAGES}")

    def _load(self) -> dict[tuple, tuple[int | None, list[tuple[int, int]]]]:
        stored = self.state.get()
        return {message_of(m): (m["last"], list(zip(m["times"], m["kinds"]))) for m in stored[0]} if stored else {}

    def _keep(self, messages: dict[tuple, tuple[int | None, list[tuple[int, int]]]], watermark: int) -> None:
        """Store what later arrivals may still depend on, and ask to be woken when the first message expires."""
        kept, expiry = [], []
        for message, (last, events) in messages.items():
            settled = [e for e in events if e[0] <= watermark]
            last = max([t for t, kind in settled if kind != SUPPRESSED], default=last)
            events = events[len(settled):]
            expires = (events[-1][0] if events else last) + HOUR
            if expires >= watermark:
                kept.append((*message, last, [t for t, _ in events], [kind for _, kind in events]))
                expiry.append(expires)
        if kept:
            self.state.update((kept,))
            self.handle.registerTimer(min(expiry) // 1000 + 1)
        else:
            self.state.clear()

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._keep({message_of(m): (None, [(t, HISTORY) for t in sorted(m["times"])]) for m in initialState.messages}, 0)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        messages, arrived = self._load(), defaultdict(list)
        for row in rows:
            arrived[row.supplierID, row.type, row.message].append((row.t, SUPPRESSED))
        for message, new in arrived.items():
            last, old = messages.get(message, (None, []))
            events = decide(last, old + new)
            messages[message] = last, events
            before, after = ({t for t, kind in some if kind == SENT} for some in (old, events))
            changes = [(t, 1) for t in after - before] + [(t, -1) for t in before - after]
            for i, (t, change) in enumerate(changes or [(None, 0)]):
                yield Row(supplierID=message[0], type=message[1], message=message[2], t=t, change=change, seen=0 if i else len(new))
        self._keep(messages, max(timerValues.getCurrentWatermarkInMs(), 0) * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self._keep(self._load(), timerValues.getCurrentWatermarkInMs() * 1000)
        yield from ()

    def close(self) -> None:
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])
