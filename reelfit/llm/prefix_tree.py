"""Pack sorted conversations into prefix trees of turns."""

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np


class Turn(NamedTuple):
    token_ids: np.ndarray
    loss_mask: np.ndarray


def pack_depth_first(
    conversations: Iterable[tuple[Any, list[Turn]]], max_tokens: int
) -> Iterator[dict]:
    """Group conversations into packs. The input must be in depth-first order.

    A pack is flushed when the next conversation's new turns would make it exceed ``max_tokens``.
    Duplicate conversations add no tokens, so the same limit also caps the conversation count.
    """
    pack = _Pack()
    for conv_id, turns in conversations:
        n_shared_turns = pack.shared_turns(turns)
        n_new_tokens = sum(len(turn.token_ids) for turn in turns[n_shared_turns:])
        exceeds_limit = n_new_tokens > 0 and pack.n_tokens + n_new_tokens > max_tokens
        if pack.conversations and (
            exceeds_limit or len(pack.conversations) >= max_tokens
        ):
            yield pack.row()
            pack, n_shared_turns = _Pack(), 0
        pack.add(conv_id, turns, n_shared_turns)
    if pack.conversations:
        yield pack.row()


class _Pack:
    """Prefix tree builder. A new conversation can only share a prefix with the latest branch."""

    def __init__(self):
        self.n_tokens = 0
        self.conversations: list[dict] = []
        self._turns: list[Turn] = []
        self._nodes: list[dict] = []
        self._positions: list[np.ndarray] = []
        self._branch: list[int] = []

    def shared_turns(self, turns: list[Turn]) -> int:
        for depth, (node, turn) in enumerate(zip(self._branch, turns)):
            if not np.array_equal(self._turns[node].token_ids, turn.token_ids):
                return depth
        return min(len(self._branch), len(turns))

    def add(self, conv_id: Any, turns: list[Turn], n_shared_turns: int) -> None:
        del self._branch[n_shared_turns:]
        for turn in turns[n_shared_turns:]:
            self._extend_branch(turn)
        for node in self._branch:
            self._nodes[node]["n_conversations"] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": self._branch[-1]})

    def row(self) -> dict:
        return {
            "token_ids": np.concatenate([turn.token_ids for turn in self._turns]),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self._turns]),
            "turns": self._nodes,
            "conversations": self.conversations,
        }

    def _extend_branch(self, turn: Turn) -> None:
        ancestors = self._branch_intervals()
        first_position = sum(end - start for start, end in ancestors)
        start, length = self.n_tokens, len(turn.token_ids)
        self.n_tokens += length
        self._branch.append(len(self._nodes))
        self._turns.append(turn)
        self._positions.append(
            np.arange(first_position, first_position + length, dtype=np.int32)
        )
        self._nodes.append(
            {
                "start": start,
                "end": self.n_tokens,
                "n_conversations": 0,
                "ancestors": ancestors,
            }
        )

    def _branch_intervals(self) -> list[tuple[int, int]]:
        """Return the token intervals of the current branch, merging adjacent turns."""
        if not self._branch:
            return []
        last_node = self._nodes[self._branch[-1]]
        ancestors = last_node["ancestors"]
        if ancestors and ancestors[-1][1] == last_node["start"]:
            return [*ancestors[:-1], (ancestors[-1][0], last_node["end"])]
        return [*ancestors, (last_node["start"], last_node["end"])]
