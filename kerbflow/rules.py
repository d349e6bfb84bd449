"""Thresholds for congestion levels, alerts and police interventions."""

from dataclasses import dataclass

MINUTES_PER_DAY = 24 * 60

# Valid ranges (inclusive) for sensor readings; out-of-range values are fault codes.
PLAUSIBLE_VEHICLES = (0, 1000)
PLAUSIBLE_SPEED = (0, 200)


@dataclass(frozen=True)
class Rules:
    """Business rules shared by the streaming and batch jobs.

    The congestion index is the sum of a speed component and a volume component. The speed component
    decreases from ``speed_weight`` at a standstill to 0 at ``free_speed`` km/h. The volume
    component increases to ``volume_weight`` at ``full_volume`` vehicles.
    """

    free_speed: int = 70
    speed_weight: int = 70
    full_volume: int = 200
    volume_weight: int = 30

    # Minimum index for each congestion level.
    critical_index: int = 75
    high_index: int = 50
    moderate_index: int = 25

    # Readings below this speed (km/h) trigger an alert.
    critical_speed: int = 10
    # Daily alert count at which a junction needs police intervention.
    intervention_alerts: int = 5

    window_minutes: int = 5
    # Watermark delay: how far event time may advance past a streaming window before it closes.
    lateness_minutes: int = 10
    # Whether a message may advance event time beyond its own broker timestamp.
    trust_clocks: bool = False
    retention_days: int = 30

    def __post_init__(self) -> None:
        if min(self.free_speed, self.full_volume, self.critical_speed) <= 0:
            raise ValueError(
                "free_speed, full_volume and critical_speed must be positive"
            )
        if not self.moderate_index <= self.high_index <= self.critical_index:
            raise ValueError("the level cuts must ascend from moderate to critical")
        if self.window_minutes <= 0 or MINUTES_PER_DAY % self.window_minutes:
            raise ValueError("window_minutes must divide a day")
        if self.intervention_alerts < 1:
            raise ValueError("intervention_alerts must be at least 1")
        if self.lateness_minutes < 0 or self.retention_days < 0:
            raise ValueError("lateness_minutes and retention_days cannot be negative")


DEFAULT_RULES = Rules()
# Recorded messages are processed by event time only, regardless of where or when they were captured.
RECORDING_RULES = Rules(trust_clocks=True)
