"""Field definitions and schemas for telemetry events at each stage of the pipeline."""

# Maps each column name to the JSON key of its event field. Keys are case-sensitive.
EVENT_KEYS = {
    "turbine_id": "Turbine_ID",
    "nacelle_position": "Nacelle_Position",
    "wind_direction": "Wind_direction",
    "ambient_air_temp": "Ambient_Air_temp",
    "bearing_temp": "Bearing_Temp",
    "blade_pitch_angle": "BladePitchAngle",
    "gearbox_sump_temp": "GearBoxSumpTemp",
    "generator_speed": "Generator_Speed",
    "hub_speed": "Hub_Speed",
    "power": "Power",
    "wind_speed": "Wind_Speed",
    "gear_temp": "GearTemp",
    "generator_temp": "GeneratorTemp",
    "ts": "Timestamp",
}

FIELDS = tuple(EVENT_KEYS)
METRICS = FIELDS[1:-1]
ANGLES = ("nacelle_position", "wind_direction")
COMPONENT_TEMPERATURES = (
    "bearing_temp",
    "gearbox_sump_temp",
    "gear_temp",
    "generator_temp",
)

# Rows that share this key are versions of the same reading: replays or corrections.
READING_KEY = ("turbine_id", "ts")

# The unique key of a message in the topic, and the sort key for arrival order.
POSITION_KEY = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("broker_ts", *POSITION_KEY)

# The loggers' local time zone and the turbines' rated power.
FLEET_ZONE = "America/Chicago"
RATED_POWER_KW = 1500.0

EVENT_SCHEMA = (
    f"turbine_id string, {', '.join(f'{m} double' for m in METRICS)}, ts timestamp"
)
POSITION_SCHEMA = "partition_no bigint, msg_offset bigint"
READING_SCHEMA = f"id bigint, {EVENT_SCHEMA}"
LOADED_SCHEMA = f"{POSITION_SCHEMA}, {EVENT_SCHEMA}"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, topic string, msg_key binary, payload binary, broker_ts timestamp"
QUARANTINE_SCHEMA = (
    f"{POSITION_SCHEMA}, topic string, broker_ts timestamp, payload binary, "
    "reason string, bad_keys string"
)
REPORT_SCHEMA = (
    "run_id bigint, file_id bigint, line_no bigint, error_text string, "
    f"{POSITION_SCHEMA}, report_ts timestamp"
)
COMMIT_SCHEMA = (
    "commit_id bigint, group_name string, partition_no bigint, next_offset bigint, "
    "commit_ts timestamp"
)
