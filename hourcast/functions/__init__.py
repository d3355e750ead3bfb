"""Column expressions shared by the operators; all run inside the JVM."""
from hourcast.functions.time import parse_forecast_hour

__all__ = [ "parse_forecast_hour"]
