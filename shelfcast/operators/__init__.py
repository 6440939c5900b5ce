"""Lazy DataFrame operators over daily panels and forecasts."""
