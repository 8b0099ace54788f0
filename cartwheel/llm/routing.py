"""Shuffling entries of a few bytes in parcels that stay full however many addresses there are.

Addresses grow in number with the corpus, while a sender's entries don't. Sent directly, each entry
of a large corpus would travel in a row of its own. So many addresses are laid out as a square grid.
A sender makes one parcel per grid row, for a relay in that row, and a relay repacks what it gets
into one parcel per address of its row. Of a million addresses, each then writes to a thousand.
"""

import math
from dataclasses import dataclass
from itertools import compress
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartwheel.llm import tasks
from cartwheel.llm.arrays import pack_by_key, unpack
from cartwheel.llm.tasks import Output

# Up to so many addresses, parcels are full enough that a second shuffle wouldn't pay.
_MAX_DIRECT = 16_384


@dataclass(frozen=True)
class Route:
    """The way to `addresses` groups, which the column `key` numbers from 0."""

    key: str
    addresses: int
    fields: tuple[str, ...]
    grid_width: int | None

    @classmethod
    def to(cls, key: str, addresses: int, *fields: str) -> "Route":
        """Choose the way for entries that have some or all of `fields`."""
        width = math.isqrt(addresses - 1) + 1 if addresses > _MAX_DIRECT else None
        return cls(key, addresses, fields, width)

    @property
    def schema(self) -> str:
        """The columns of what `send` returns."""
        packed = [*self.fields, "places"] if self.grid_width else self.fields
        return ", ".join([f"{self.key} long", *(f"{name} binary" for name in packed)])

    def send(
        self, addresses: np.ndarray, origin: int | None = None, **contents: np.ndarray
    ) -> dict[str, Any]:
        """Within a task: pack entries for their `addresses`.

        `origin`, by default the task's partition, picks the relay in each row. A retried task thus
        takes the same way, and a relay gets about as many entries as an address.
        """
        if not self.grid_width:
            return pack_by_key(self.key, addresses, **contents)
        origin = TaskContext.get().partitionId() if origin is None else origin
        places = addresses % self.grid_width
        relays = addresses - places + origin % self.grid_width
        return pack_by_key(
            self.key, relays, places=places.astype(np.uint16), **contents
        )

    def deliver(self, sent: DataFrame) -> DataFrame:
        """All entries that were sent, in parcels whose `key` is their address."""
        if not self.grid_width:
            return sent
        return tasks.map_groups(sent, [self.key], self._repack, self.schema).drop(
            "places"
        )

    def _repack(self, relay: pa.Table) -> Output:
        row_start = relay[self.key][0].as_py() // self.grid_width * self.grid_width
        is_filled = np.column_stack(
            [relay[name].is_valid().to_numpy() for name in self.fields]
        )
        for kind in np.unique(is_filled, axis=0):
            alike = relay.filter((is_filled == kind).all(axis=1))
            places = unpack(alike["places"], np.uint16)[0].astype(np.int64)
            contents = {
                name: unpack(alike[name], np.uint8)[0].reshape(len(places), -1)
                for name in compress(self.fields, kind)
            }
            yield pack_by_key(self.key, row_start + places, **contents)
