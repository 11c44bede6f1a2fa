"""Declarative chat templates: role markers, allowed role transitions and loss masking."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Role:
    """The markers, allowed state transitions and loss mask settings for one role."""

    opening: str
    closing: str
    followed_by: tuple[str, ...] = ()
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role definitions, valid starting roles, and fallback markers for undeclared roles.

    A turn with an undeclared role is formatted as the role name between the `other` markers, then
    its text and the closing marker again, so that even an invalid conversation can be parsed.

    Text is escaped by doubling backslashes and inserting one after a marker's first character.
    This prevents marker injection, whether by the text alone or combined with adjacent markers.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    beginning: str = "<s>"
    other: Role = Role("[ROLE]", "[/ROLE]")

    def __post_init__(self) -> None:
        referenced = {
            *self.first,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if undeclared := referenced - set(self.roles):
            raise ValueError(f"Undeclared roles: {sorted(undeclared)}")
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two or more characters and no backslash")
        for marker in self.markers:
            if any(
                marker[0] in m[1:] or (m != marker and m.startswith(marker))
                for m in self.markers
            ):
                raise ValueError(f"The marker {marker!r} can overlap with a marker")
        if len({role.opening for role in (*self.roles.values(), self.other)}) <= len(
            self.roles
        ):
            raise ValueError("Every role needs an opening marker of its own")

    @cached_property
    def markers(self) -> list[str]:
        roles = (*self.roles.values(), self.other)
        return sorted(
            {self.beginning, *(m for r in roles for m in (r.opening, r.closing))}
        )

    @cached_property
    def escape_pattern(self) -> str:
        """A regex matching the characters after which escaping inserts a backslash."""
        marker_starts = (
            f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.markers
        )
        return "|".join([r"\\", *marker_starts])

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into one (role, unescaped text) tuple per turn."""
        marker_pattern = f"({'|'.join(map(re.escape, self.markers))})"
        parts = re.split(marker_pattern, formatted_text.removeprefix(self.beginning))
        segments = zip(parts[1::2], map(unescape, parts[2::2]))
        role_names = {role.opening: name for name, role in self.roles.items()}
        turns = []
        for opening, text in segments:
            turns.append(
                (role_names[opening], text)
                if opening in role_names
                else (text, next(segments)[1])
            )
            next(segments)
        return turns


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


INSTRUCT = ChatTemplate(
    roles={
        "system": Role("[SYS]", "[/SYS]", followed_by=("user",)),
        "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
        "assistant": Role(
            "[REPLY]",
            "</s>",
            followed_by=("user", "tool"),
            may_end=True,
            loss_on_text=True,
        ),
        "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
    },
    first=("system", "user"),
)
