"""Runnable jobs over a data folder."""
