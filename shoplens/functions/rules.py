"""Business rules: discount bands and the sensor alert rules.

The values below are the shop's rule book; they must stay exactly as they
are for the reports to agree with the operational system.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Discount bands in report order, with the upper bound each one includes.
#: A discount of exactly 0 is "No Discount"; anything not covered (above
#: 0.30, negative or missing) is "31%+".
DISCOUNT_BANDS = ["No Discount", "1-10%", "11-20%", "21-30%", "31%+"]


def discount_band(c: str | Column = "discount") -> Column:
    d = F.col(c) if isinstance(c, str) else c
    return (F.when(d == 0, "No Discount")
            .when((d > 0) & (d <= 0.10), "1-10%")
            .when((d > 0.10) & (d <= 0.20), "11-20%")
            .when((d > 0.20) & (d <= 0.30), "21-30%")
            .otherwise("31%+"))


#: Sensor unit per type: Temperature Celsius, Humidity %, Pressure hPa,
#: Vibration mm/s, Light Lux, CO2 ppm.
SENSOR_UNITS = {
    "Temperature": "Celsius",
    "Humidity": "%",
    "Pressure": "hPa",
    "Vibration": "mm/s",
    "Light": "Lux",
    "CO2": "ppm",
}

#: Alert rules in the order they are tried: (sensor type, comparison,
#: threshold, alert label). Comparisons are strict. Light never alerts.
ALERT_RULES = [
    ("Temperature", ">", 40.0, "HIGH_TEMP"),
    ("Temperature", "<", -5.0, "LOW_TEMP"),
    ("Humidity", ">", 85.0, "HIGH_HUMI"),
    ("CO2", ">", 1500.0, "HIGH_CO2"),
    ("Vibration", ">", 8.0, "HIGH_VIB"),
    ("Pressure", "<", 950.0, "LOW_PRES"),
    ("Pressure", ">", 1080.0, "HIGH_PRES"),
]

#: Label of a flagged reading that breaks no rule.
NO_RULE_LABEL = "NORMAL"


def _breaks(rule: tuple[str, str, float, str], type_col: Column, value_col: Column) -> Column:
    sensor_type, op, threshold, _ = rule
    cmp = value_col > threshold if op == ">" else value_col < threshold
    return (type_col == sensor_type) & cmp


def alert_label(type_col: str | Column = "sensor_type",
                value_col: str | Column = "value") -> Column:
    """Label of the first rule the reading breaks, else ``NORMAL``."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    v = F.col(value_col) if isinstance(value_col, str) else value_col
    expr = None
    for rule in ALERT_RULES:
        cond = _breaks(rule, t, v)
        expr = F.when(cond, rule[3]) if expr is None else expr.when(cond, rule[3])
    return expr.otherwise(NO_RULE_LABEL)


def rule_alert(type_col: str | Column = "sensor_type",
               value_col: str | Column = "value") -> Column:
    """True when the reading breaks a rule; false for unknown types or null values."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    v = F.col(value_col) if isinstance(value_col, str) else value_col
    hit = F.lit(False)
    for rule in ALERT_RULES:
        hit = hit | F.coalesce(_breaks(rule, t, v), F.lit(False))
    return hit


def rule_unit(type_col: str | Column = "sensor_type") -> Column:
    """The unit a sensor type reports in; null for unknown or null types."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = None
    for sensor_type, unit in SENSOR_UNITS.items():
        expr = F.when(t == sensor_type, unit) if expr is None else expr.when(t == sensor_type, unit)
    return expr
