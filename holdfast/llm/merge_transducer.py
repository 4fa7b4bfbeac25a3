"""Compile byte-pair encoding (BPE) merges into a deterministic transducer that counts tokens without building them.

A token sequence is a valid BPE tokenization if and only if no merge would have applied first across the boundary of
two adjacent tokens. This defines a finite automaton over bytes with one accepting path per input (Berglund, Martens
and van der Merwe, 2024). It is determinized here by subset construction: a state is the set of viable parses of the
last few bytes, and each transition emits the number of tokens completed by all of those parses.
The full automaton would be very large, so transitions are compiled lazily and cached.
"""

from bisect import bisect_left
from collections import defaultdict

# A state is a flat tuple: the ID of the token ending here and that parse's pending token count, followed by an ID and
# a pending count for each partial token. No token ends at the start of a piece.
_START = (-1, 0)
_COUNT_BITS = 12


class MergeTransducer:
    """BPE token counter that caches about ``max_transitions`` transitions and resets the cache beyond that."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], max_transitions: int = 600_000
    ):
        self._tokens = sorted(
            [bytes([byte]) for byte in range(256)]
            + [left + right for left, right in merges]
        )
        token_ids = {token: token_id for token_id, token in enumerate(self._tokens)}
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        is_ordered = all(
            merge_ranks.get(part, -1) < rank
            for rank, pair in enumerate(merges)
            for part in pair
        )
        if len(merge_ranks) < len(merges) or not is_ordered:
            raise ValueError(
                "Each token must be made by one merge, of parts that earlier merges make"
            )

        # Sets of tokens that share a first byte are stored as bitmasks over the sorted vocabulary.
        offsets = [token_ids[bytes([byte])] for byte in range(256)] + [
            len(self._tokens)
        ]
        self._starting_with = [
            (1 << offsets[byte + 1] - offsets[byte]) - 1 for byte in range(256)
        ]
        self._right_part = {
            token_ids[left + right]: (token_ids[right], rank)
            for rank, (left, right) in enumerate(merges)
        }
        self._prevents = defaultdict(list)
        descendants = defaultdict(int)
        for rank, (left, right) in reversed(list(enumerate(merges))):
            descendants[left] |= (
                descendants.pop(left + right, 0)
                | 1 << token_ids[left + right] - offsets[left[0]]
            )
            blocked_mask = (
                descendants[right] | 1 << token_ids[right] - offsets[right[0]]
            )
            self._prevents[token_ids[left] << 8 | right[0]].append((rank, blocked_mask))
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._states, self._state_numbers, self._transitions = [_START], {_START: 0}, {}
        self._readings, self._reading_numbers, self._steps = [], {}, {}

    def _may_follow(self, token_id: int, byte: int) -> int:
        """Return a bitmask of the tokens starting with ``byte`` that can follow ``token_id``.

        A token is excluded if a merge with the right edge of ``token_id`` would apply first.
        """
        allowed_mask = self._starting_with[byte]
        parent_rank = len(self._tokens)
        while token_id >= 0:
            for rank, blocked_mask in self._prevents.get(token_id << 8 | byte, ()):
                if rank < parent_rank:
                    allowed_mask &= ~blocked_mask
            token_id, parent_rank = self._right_part.get(token_id, _START)
        return allowed_mask

    def _reading(
        self, prefix: bytes, first_id: int, candidates: int
    ) -> tuple[int, int]:
        """Return the ID of the candidate equal to ``prefix`` and a parse ID for the rest, each -1 if there is none.

        ``candidates`` is a bitmask of tokens starting at ``first_id``.
        """
        is_complete = candidates & 1 and self._tokens[first_id] == prefix
        parse = (prefix, first_id, candidates - is_complete)
        if parse[2] and parse not in self._reading_numbers:
            self._reading_numbers[parse] = len(self._readings)
            self._readings.append(parse)
        return first_id if is_complete else -1, self._reading_numbers.get(parse, -1)

    def _continued(self, parse_id: int, byte: int) -> tuple[int, int]:
        if (step := self._steps.get(parse_id << 8 | byte)) is None:
            prefix, first_id, candidates = self._readings[parse_id]
            next_prefix = prefix + bytes([byte])
            end = first_id + candidates.bit_length()
            low = bisect_left(self._tokens, next_prefix, first_id, end)
            high = (
                bisect_left(self._tokens, prefix + bytes([byte + 1]), low, end)
                if byte < 255
                else end
            )
            remaining = candidates >> low - first_id & (1 << high - low) - 1
            step = self._steps[parse_id << 8 | byte] = self._reading(
                next_prefix, low, remaining
            )
        return step

    def _compile(self, state: int, byte: int) -> int:
        """Compile and cache a transition, packed as the next state with the emitted token count in the low bits."""
        last_token_id, pending_count, *partials = self._states[state]
        first_byte = bytes([byte])
        new_token_step = self._reading(
            first_byte,
            bisect_left(self._tokens, first_byte),
            self._may_follow(last_token_id, byte),
        )
        steps = [(new_token_step, pending_count)]
        steps += [
            (self._continued(parse_id, byte), count)
            for parse_id, count in zip(partials[::2], partials[1::2])
        ]
        parses = [
            (token_id, count + 1) for (token_id, _), count in steps if token_id >= 0
        ]
        parses += [(parse_id, count) for (_, parse_id), count in steps if parse_id >= 0]
        n_emitted = min(count for _, count in parses)
        next_state = tuple(
            value
            for parse_id, count in parses
            for value in (parse_id, count - n_emitted)
        )
        if next_state not in self._state_numbers:
            self._state_numbers[next_state] = len(self._states)
            self._states.append(next_state)
        transition = self._transitions[state << 8 | byte] = (
            self._state_numbers[next_state] << _COUNT_BITS | n_emitted
        )
        return transition

    def count(self, piece: bytes) -> int:
        """Return the number of BPE tokens in ``piece``."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        get_transition = self._transitions.get
        state = 0
        total = 0
        for byte in piece:
            transition = get_transition(state << 8 | byte) or self._compile(state, byte)
            state = transition >> _COUNT_BITS
            total += transition - (state << _COUNT_BITS)
        return total + self._states[state][1]
