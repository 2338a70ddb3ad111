"""Configuration options for a repair."""

from dataclasses import dataclass
from typing import Literal, Self

from keymend.arguments import validate_choice
from keymend.operators.duplicates import DuplicateSelection
from keymend.store import STRING_CLASS

CollisionPolicy = Literal["block", "block_partial", "merge"]
DanglingPolicy = Literal["keep", "cascade", "error"]
AppPolicy = Literal["delete", "keep_unpaired", "merge"]


@dataclass(frozen=True)
class RepairOptions:
    """Repair settings. The defaults define the *plain* repair, which makes minimal changes; see also `complete`.

    Attributes:
        string_class: Name of the class whose values store string ids.
        copies: Which duplicates to merge. ``newest`` merges only the highest id of each class and string into
            the original. ``all`` merges every duplicate, including values that collide only with each other.
        collisions: How to handle a context whose remapped key already exists. ``block`` skips the update that
            would complete a known conflicting key, based on contexts with all components mapped.
            ``block_partial`` considers contexts with any component mapped. ``merge`` remaps every
            context, then deduplicates by key, keeping the oldest.
        on_dangling: How to handle a context that still references a deleted value: keep it,
            cascade the delete to it, or fail the repair with an error.
        apps: How to handle an app whose name is a duplicate value. ``delete`` removes it and remaps its
            entries to the app with the original name, or sets their app to null if there is none.
            ``keep_unpaired`` keeps and renames an app that has no such match. ``merge`` renames all of
            them, then deduplicates by name, keeping the oldest.
        strict: Fail if a value or an app matches multiple originals, instead of choosing the oldest.
        check_references: Fail before writing if any reference would become dangling or null.
        guard_unique_key: Fail on a unique key violation in the input or between steps, not only at the end.
        guard_several_matches: Like ``strict``, but count and save all ambiguous matches before failing.
        guard_shared_bundle: Fail if a context to be updated shares its bundle and the affected component with
            another. All three guards apply to the steps of ``copies="newest"``; see `reports.guards`.
    """

    string_class: str = STRING_CLASS
    copies: DuplicateSelection = "newest"
    collisions: CollisionPolicy = "block"
    on_dangling: DanglingPolicy = "keep"
    apps: AppPolicy = "delete"
    strict: bool = False
    check_references: bool = False
    guard_unique_key: bool = False
    guard_several_matches: bool = False
    guard_shared_bundle: bool = False

    def __post_init__(self) -> None:
        validate_choice("copies", self.copies, DuplicateSelection)
        validate_choice("collisions", self.collisions, CollisionPolicy)
        validate_choice("on_dangling", self.on_dangling, DanglingPolicy)
        validate_choice("apps", self.apps, AppPolicy)
        if self.guards and self.copies != "newest":
            raise ValueError("the guards need copies='newest'")

    @classmethod
    def complete(cls, string_class: str = STRING_CLASS) -> Self:
        """Return the safest options: unique keys hold, no history is lost and the repair is idempotent."""
        return cls(
            string_class,
            copies="all",
            collisions="merge",
            apps="merge",
            check_references=True,
        )

    @property
    def guards(self) -> list[str]:
        """Names of the enabled guards."""
        return [
            name.removeprefix("guard_")
            for name, enabled in vars(self).items()
            if enabled and name.startswith("guard_")
        ]

    @property
    def drops_contexts(self) -> bool:
        return self.collisions == "merge" or self.on_dangling == "cascade"


DEFAULT_OPTIONS = RepairOptions()
STRICT_OPTIONS = RepairOptions(
    guard_unique_key=True, guard_several_matches=True, guard_shared_bundle=True
)
