"""Operators: validation rules, enrichment, KPIs, serving items and reports."""

from cadenza.operators import enrich, kpis, quality, serving

__all__ = ["enrich", "kpis", "quality", "serving"]
