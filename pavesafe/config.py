"""Run parameters with the defaults of the hazard pipeline."""

from __future__ import annotations

from dataclasses import dataclass, field


def _default_status_severity() -> dict[str, int]:
    # Workflow status text -> severity; every other value (null included) gets
    # the default severity.  Lookup is exact: case and spaces count.
    return {"Open - Dup": 2, "Open": 3, "Closed": 4}


@dataclass(frozen=True)
class HazardConfig:
    """Parameters of every stage; a frozen value so runs are reproducible."""

    # ingest of service requests
    request_limit: int = 50_000
    damage_type: str = "D40"
    source_label: str = "city_311"
    status_severity: dict[str, int] = field(default_factory=_default_status_severity)
    default_severity: int = 3

    # validity rules, bounds inclusive
    lat_min: float = -90.0
    lat_max: float = 90.0
    lon_min: float = -180.0
    lon_max: float = 180.0
    severity_min: int = 1
    severity_max: int = 5

    # grids in degrees: near-duplicate cells and hotspot cells
    dedup_precision: float = 0.00005
    grid_precision: float = 0.001

    # hotspot thresholds (inclusive) and score
    min_count: int = 3
    min_severity: float = 2.0
    weight_count: float = 0.6
    weight_severity: float = 0.4
    max_severity: float = 5.0
    score_decimals: int = 6

    # edge weights
    base_danger: float = 0.05
    epsilon: float = 1e-9

    # routing and reporting
    speed_mps: float = 8.33
    earth_radius_m: float = 6_371_009.0
    top_k: int = 300
    histogram_bins: int = 35
    sample_size: int = 5_000
    sample_seed: int = 42

    def __hash__(self) -> int:  # dict field: hash by identity of the values
        return hash(tuple(sorted(self.status_severity.items())) + (self.request_limit,))


DEFAULT = HazardConfig()
