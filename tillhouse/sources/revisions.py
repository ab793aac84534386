"""Versioned metadata for an environment's rebuilds: rebuilt table locations and validation rule overrides."""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from tillhouse.files import HadoopFileSystem
from tillhouse.operators.rules import Rules


@dataclass(frozen=True)
class Revision:
    """A numbered snapshot of an environment's rebuild metadata.

    ``homes`` maps each rebuilt table or restated feed to its subdirectory. ``gates`` maps feeds to validation rules.
    """

    number: int = 0
    homes: dict[str, str] = field(default_factory=dict)
    gates: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def latest(cls, fs: HadoopFileSystem, env_dir: str) -> "Revision":
        """Load the latest committed revision from ``env_dir``, or return an empty revision if there is none."""
        paths = fs.find(env_dir, "revisions/[0-9]*.json")
        return (
            cls(**json.loads(fs.read_text(f"{env_dir}/{paths[-1]}")))
            if paths
            else cls()
        )

    def following(
        self, rebuilt_names: Iterable[str], rules_by_feed: Mapping[str, Rules]
    ) -> "Revision":
        """Return the next revision, assigning a new subdirectory to ``rebuilt_names`` and applying rule overrides."""
        locations = dict.fromkeys(
            rebuilt_names, f"revisions/{self.number + 1:06d}_{uuid.uuid4().hex[:12]}"
        )
        rule_overrides = {feed: dict(rules) for feed, rules in rules_by_feed.items()}
        return Revision(
            self.number + 1, self.homes | locations, self.gates | rule_overrides
        )

    def commit(self, fs: HadoopFileSystem, env_dir: str) -> None:
        """Commit this revision. Fails if another job has already committed the same revision number."""
        temp_path = f"{env_dir}/revisions/_{uuid.uuid4().hex}"
        fs.create(temp_path, json.dumps(asdict(self), indent=1))
        fs.move(temp_path, f"{env_dir}/revisions/{self.number:06d}.json")
