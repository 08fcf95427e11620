"""Compliance and risk analytics for safety-equipment inspections, built on PySpark."""

from sitewarden.model import Model

__all__ = ["Model"]
