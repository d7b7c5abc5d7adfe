"""Provenance tracking, so a dataset is reused only when its inputs and settings match."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any

from reelfit.runtime.files import Location

_PROVENANCE_FILE = "origin.json"


@dataclass(frozen=True)
class Provenance:
    """The ``path`` and ``files`` digest of each input table, and the settings that were applied."""

    inputs: dict[str, dict[str, Any]]
    settings: dict[str, Any]

    def save(self, folder: Location) -> None:
        (folder / _PROVENANCE_FILE).write_json(asdict(self))

    @classmethod
    def load(cls, folder: Location) -> Provenance | None:
        return (
            cls(**(folder / _PROVENANCE_FILE).read_json())
            if (folder / _PROVENANCE_FILE).exists()
            else None
        )

    def made(self, folder: Location) -> bool:
        """Return whether ``folder`` has this provenance. Deleted inputs match by path only."""
        stored = self.load(folder)
        return (
            stored is not None
            and stored.settings == json.loads(json.dumps(asdict(self)))["settings"]
            and stored.inputs.keys() == self.inputs.keys()
            and all(
                fingerprint.items() <= stored.inputs[name].items()
                for name, fingerprint in self.inputs.items()
            )
        )
