"""Streaming sources, sinks, query supervision and the message format of the site's event topic."""
