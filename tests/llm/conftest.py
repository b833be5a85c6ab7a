from hypothesis import HealthCheck, settings

# Disable timing checks: Spark runs on the same machine, so example durations are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
