"""Audits and analyses of the lake and the popularity mart."""
