"""Settings shared by the migration, snapshot and labelling jobs.

Every value that names a site, a project or a vocabulary is a parameter here, so a
team migrating another tracker changes one object instead of editing expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# Bug statuses the migration accepts.
KNOWN_STATUSES = ("NEW", "CONFIRMED", "REOPENED", "RESOLVED")

# Resolutions the migration accepts.
KNOWN_RESOLUTIONS = (
    "DUPLICATE", "FIXED", "INVALID", "LATER", "MOVED", "REMIND", "WONTFIX", "WORKSFORME",
)

# Attribute names the export envelope (the root element) must carry, no more, no fewer.
ENVELOPE_ATTRIBUTES = ("exporter", "maintainer", "urlbase", "version")

# Checks that decide whether a bug can be migrated.
MIGRATION_RULES = (
    "file_name", "well_formed", "envelope", "id_match", "status", "resolution", "resolved",
    "dup_id", "timestamp", "description", "external_ref", "notice",
)

# Checks that decide whether a bug can be labelled on the new tracker.
LABELLING_RULES = ("file_name", "well_formed", "envelope", "id_match", "ever_confirmed")

RULE_SETS = {"migration": MIGRATION_RULES, "labelling": LABELLING_RULES}

_ID = "{id}"


@dataclass(frozen=True)
class Links:
    """URL templates for links written into migrated text.

    Each template holds ``{id}`` where the bug, revision, commit, review or attachment
    id goes. ``bug_ref_prefixes`` are the spellings of a bug URL (before the digits)
    that reference fields may use; ``project`` is the home project's name, which an
    accepted external reference must not contain.
    """

    bug: str = "https://bugs.lathe.example/show_bug.cgi?id={id}"
    svn: str = "https://review.lathe.example/rL{id}"
    git: str = "https://review.lathe.example/rG{id}"
    review: str = "https://review.lathe.example/D{id}"
    attachment: str = "https://bugs.lathe.example/attachment.cgi?id={id}"
    bug_ref_prefixes: tuple[str, ...] = (
        "https://bugs.lathe.example/show_bug.cgi?id=",
        "https://bugs.lathe.example//show_bug.cgi?id=",
        "http://bugs.lathe.example/show_bug.cgi?id=",
        "https://lathe.example/bugs/show_bug.cgi?id=",
        "http://lathe.example/bugs/show_bug.cgi?id=",
    )
    project: str = "lathe"

    def __post_init__(self) -> None:
        for name in ("bug", "svn", "git", "review", "attachment"):
            template = getattr(self, name)
            if template.count(_ID) != 1:
                raise ValueError(f"URL template {name!r} must contain {_ID} exactly once")
            # A slash-free link would let the separator-led mention rules re-link
            # the commit ids that an earlier rule has just written into a URL.
            if name in ("svn", "git", "review") and "/" not in template.split(_ID)[0]:
                raise ValueError(f"URL template {name!r} needs a slash before {_ID}")

    def split(self, name: str) -> tuple[str, str]:
        prefix, suffix = getattr(self, name).split(_ID)
        return prefix, suffix


@dataclass(frozen=True)
class Redirects:
    """URL shapes of the two recorded hops from an old bug id to a new issue number."""

    short: str = "https://go.lathe.example/PR"
    archive: str = "https://forge.example/lathe-archive/bugs/issues/"
    target: str = "https://forge.example/lathe/lathe/issues/"


@dataclass(frozen=True)
class Settings:
    links: Links = field(default_factory=Links)
    redirects: Redirects = field(default_factory=Redirects)
    repository: str = "lathe/lathe"
    label: str = "confirmed"
    wrap_width: int = 80
    # The highest issue number on the new tracker before the import; imported bugs take
    # the numbers after it, one each, in ascending bug id.
    last_number_before_import: int = 400
    # Documents per subfolder of a documents folder; None writes one flat folder.
    document_shard_width: int | None = None


DEFAULT = Settings()

_REPOSITORY = re.compile(r"[A-Za-z0-9_.-]+/[A-Za-z0-9_.-]+")
_LABEL = re.compile(r"[a-z][a-z0-9_-]*")


def check_repository(name: str) -> str:
    """Reject a repository name unless the whole of it is ``owner/name``."""
    if not isinstance(name, str) or not _REPOSITORY.fullmatch(name):
        raise ValueError(f"bad repository name: {name!r}")
    return name


def check_label(name: str) -> str:
    """Reject a label unless the whole of it is a lower-case word."""
    if not isinstance(name, str) or not _LABEL.fullmatch(name):
        raise ValueError(f"bad label name: {name!r}")
    return name
