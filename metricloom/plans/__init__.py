"""Semantic models: metrics by dimensions over related tables."""

from metricloom.plans.semantic import (
    Dimension,
    Fact,
    Filter,
    LogicalTable,
    Metric,
    Relationship,
    SemanticModel,
)

__all__ = [
    "Dimension",
    "Fact",
    "Filter",
    "LogicalTable",
    "Metric",
    "Relationship",
    "SemanticModel",
]
