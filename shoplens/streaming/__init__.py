"""Logs followed as they grow; see :mod:`shoplens.streaming.follow`."""
