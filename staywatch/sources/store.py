"""The model store: training runs, registered versions, the current dataset and the drift baseline.

The latest entry in the ``state`` journal is the single source of truth for what is live, and everything
an entry references is immutable. The model, dataset and baseline are therefore committed atomically: if
a job fails before the commit, readers still see the previous state. Only one job should write at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from staywatch.errors import StoreError
from staywatch.operators.scoring import ChurnModel
from staywatch.operators.selection import latest_per_key
from staywatch.sources.datasets import Dataset
from staywatch.sources.folder import Folder, Journal
from staywatch.sources.local import create_local_df
from staywatch.sources.model_files import load_model, save_model

_TRACKING_SCHEMA = "run_id string, model_version bigint, figures array<struct<kind string, name string, value double>>"
_REGISTRY_SCHEMA = (
    "model_version bigint, run_id string, registered_at timestamp_ntz, is_latest boolean, "
    "test_rows bigint, test_accuracy double"
)


@dataclass(frozen=True)
class Registration:
    """A registered model version, pinned to one save of its run so that later saves cannot change it."""

    version: int
    run_id: str
    save_no: int
    registered_at: str
    imported: bool = False
    test_rows: int | None = None
    test_accuracy: float | None = None
    withdraws: int | None = None

    @property
    def time(self) -> datetime:
        return datetime.fromisoformat(self.registered_at)

    @property
    def model(self) -> tuple[str, int]:
        """The key of the saved model, shared by all versions that reference it."""
        return self.run_id, self.save_no


class ModelStore:
    """A model store at ``path``, which need not exist yet. Nothing is cached, so new versions are always visible."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._state = self.journal("state")
        self._tracking = self.journal("tracking")

    @property
    def path(self) -> str:
        return self._folder.path

    def journal(self, name: str) -> Journal:
        """Return the named journal, which a job can use for its own records."""
        return Journal(self._folder, name)

    # Runs

    def run_path(self, run_id: str) -> str:
        """Return the directory for a run's artifacts, such as its excluded rows."""
        return f"{self.path}/{_run_folder(run_id)}"

    def save_run(self, model: ChurnModel) -> int:
        """Save a model under its run id without registering it, and return the run's save count."""
        return self._saves(model.run_id).append(save_model(self._folder, model))

    def log(
        self,
        run_id: str,
        parameters: Mapping[str, float] | None = None,
        metrics: Mapping[str, float | None] | None = None,
        version: int | None = None,
    ) -> None:
        """Log parameters and metrics. Logging a name again for the same run and ``version`` overwrites its value."""
        entries = [
            {
                "kind": kind,
                "name": name,
                "value": None if value is None else float(value),
            }
            for kind, values in (("parameter", parameters), ("metric", metrics))
            for name, value in (values or {}).items()
        ]
        self._tracking.append(
            {"run_id": run_id, "model_version": version, "figures": entries}
        )

    def tracking(self) -> DataFrame:
        """Return the latest logged parameters and metrics: run_id, model_version, kind, name and value."""
        logged = (
            self._tracking.as_table(_TRACKING_SCHEMA)
            .select("*", inline("figures"))
            .drop("figures")
        )
        return latest_per_key(
            logged, ["run_id", "model_version", "kind", "name"], ["entry_no"]
        ).drop("entry_no")

    def run_journal(self, run_id: str, name: str) -> Journal:
        """Return a journal scoped to the given run."""
        return self.journal(f"{_run_folder(run_id)}/{name}")

    def _saves(self, run_id: str) -> Journal:
        return self.run_journal(run_id, "model")

    def _last_save_no(self, run_id: str) -> int:
        if save_no := self._saves(run_id).last_number():
            return save_no
        raise StoreError(f"{self.path} holds no model of run {run_id}")

    # Versions

    def versions(self) -> list[int]:
        """Return the registered version numbers in ascending order."""
        return list(self._registrations())

    def registration(self, version: int | None = None) -> Registration:
        """Return the registration for ``version``, defaulting to the latest."""
        registrations = self._registrations()
        if entry := registrations.get(
            max(registrations, default=None) if version is None else version
        ):
            return entry
        raise StoreError(
            f"{self.path} holds no registered model"
            + ("" if version is None else f" numbered {version}")
        )

    def version_of(self, run_id: str) -> int | None:
        """Return the version that :meth:`register` assigned to the run, or None."""
        local_entries = (
            entry for entry in self._registrations().values() if not entry.imported
        )
        return next(
            (entry.version for entry in local_entries if entry.run_id == run_id), None
        )

    def registry(self) -> DataFrame:
        """Return one row per version: model_version, run_id, registered_at, is_latest, test_rows and test_accuracy."""
        registrations = self._registrations()
        rows = [
            (
                version,
                entry.run_id,
                entry.time,
                version == max(registrations),
                entry.test_rows,
                entry.test_accuracy,
            )
            for version, entry in registrations.items()
        ]
        return create_local_df(self.spark, rows, _REGISTRY_SCHEMA)

    def import_models(self, models: Iterable[ChurnModel]) -> None:
        """Import externally registered models with their versions and timestamps, skipping existing versions."""
        state = self._state.latest()
        existing_versions = self.versions()
        new_entries = [
            Registration(
                model.version,
                model.run_id,
                self.save_run(model),
                str(model.registered_at),
                imported=True,
            )
            for model in models
            if model.version not in existing_versions
        ]
        if new_entries:
            self._add_versions(state, new_entries)

    def register(
        self,
        run_id: str,
        test_rows: int,
        test_accuracy: float | None,
        dataset: Dataset | None = None,
    ) -> int:
        """Register a saved run as the next version, unless already registered, and return its version number.

        ``dataset`` becomes the current dataset and the drift baseline in the same commit.
        """
        state = self._state.latest()
        if (version := self.version_of(run_id)) is not None:
            return version
        entry = Registration(
            version=max(self.versions(), default=0) + 1,
            run_id=run_id,
            save_no=self._last_save_no(run_id),
            registered_at=_now(),
            test_rows=test_rows,
            test_accuracy=test_accuracy,
        )
        dataset_updates = (
            {"current": dataset.name, "baseline": dataset.name} if dataset else {}
        )
        self._add_versions(state, [entry], **dataset_updates)
        return entry.version

    def withdraw(self, version: int) -> int | None:
        """Roll back the latest ``version`` by re-registering the most recent non-withdrawn model as the next version.

        Idempotent. Returns the new version number, or None if there is no model to roll back to.
        """
        state = self._state.latest()
        registrations = self._registrations()
        replacements = {
            entry.withdraws: entry.version for entry in registrations.values()
        }
        if version in replacements:
            return replacements[version]
        if version != self.registration().version:
            raise StoreError(
                f"only the latest version can be withdrawn, which is not {version}"
            )
        withdrawn = {
            entry.model
            for entry in registrations.values()
            if entry.version in (version, *replacements)
        }
        eligible = [
            entry for entry in registrations.values() if entry.model not in withdrawn
        ]
        if not eligible:
            return None
        self._add_versions(
            state,
            [
                replace(
                    eligible[-1],
                    version=version + 1,
                    registered_at=_now(),
                    withdraws=version,
                )
            ],
        )
        return version + 1

    def load(self, version: int | None = None, run_id: str | None = None) -> ChurnModel:
        """Load a model by version or by run id (registered or not). Defaults to the latest version."""
        if run_id is None:
            entry = self.registration(version)
            model = load_model(
                self._folder, self._saves(entry.run_id).entry(entry.save_no)
            )
            return replace(model, version=entry.version, registered_at=entry.time)
        if version is not None:
            raise StoreError("name a model by its version or by its run id, not both")
        save_no = self._last_save_no(run_id)
        for entry in self._registrations().values():
            if (entry.run_id, entry.save_no) == (run_id, save_no):
                return self.load(entry.version)
        return load_model(self._folder, self._saves(run_id).entry(save_no))

    def _registrations(self) -> dict[int, Registration]:
        return {
            entry["version"]: Registration(**entry)
            for entry in self._state.latest().get("versions", [])
        }

    def _add_versions(
        self, state: dict, new_entries: Iterable[Registration], **state_updates: str
    ) -> None:
        entries = [*state.get("versions", []), *map(asdict, new_entries)]
        self._state.amend(
            state,
            versions=sorted(entries, key=lambda entry: entry["version"]),
            **state_updates,
        )

    # Datasets

    def add_dataset(
        self, records: DataFrame, made_from: DataFrame | None = None
    ) -> Dataset:
        """Copy a snapshot into the store if it is not already present, without making it current."""
        return Dataset.add(self._folder, records, made_from)

    def promote(self, dataset: Dataset, as_baseline: bool = False) -> None:
        """Make ``dataset`` current. If ``as_baseline`` is set, also use its test rows as the drift baseline."""
        state = self._state.latest()
        updates = dict.fromkeys(
            ["current", "baseline"] if as_baseline else ["current"], dataset.name
        )
        if any(state.get(role) != dataset.name for role in updates):
            self._state.amend(state, **updates)

    def current(self) -> Dataset:
        """Return the current snapshot."""
        return self._dataset("current")

    def baseline(self) -> Dataset:
        """Return the baseline snapshot. Candidates are compared against its test rows."""
        return self._dataset("baseline")

    def _dataset(self, role: str) -> Dataset:
        if name := self._state.latest().get(role):
            return Dataset(self._folder, name)
        raise StoreError(
            f"{self.path} has no {role} data; train a model or initialise the store first"
        )


def _now() -> str:
    return str(datetime.now(UTC).replace(tzinfo=None))


def _run_folder(run_id: str) -> str:
    """Return a run's relative path. Run ids may come from other systems, so any that are not path-safe are hashed."""
    is_path_safe = re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}", run_id)
    return f"runs/{run_id if is_path_safe else hashlib.sha256(run_id.encode()).hexdigest()}"
