"""Delimit conversation turns with markers and escape their content to prevent marker injection."""

import re
from dataclasses import dataclass
from functools import cached_property

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format in which each turn is ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or ``reserved`` string. Reserved strings are markers in other chat formats.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        control_strings = (*self.markers, *self.reserved)
        if len(set(self.markers)) < 3 or any(
            len(s) < 2 or "\\" in s for s in control_strings
        ):
            raise ValueError(
                "markers must differ, and control strings need two characters and no backslash"
            )
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError("no marker may begin inside another one")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The three markers, in the order they appear in a turn."""
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``."""
        return self._control_start.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.role_end))) for turn in turns]

    @cached_property
    def _control_start(self) -> re.Pattern:
        control_pattern = "|".join(map(re.escape, (*self.markers, *self.reserved)))
        return re.compile(rf"\\|(?={control_pattern}).", re.DOTALL)
