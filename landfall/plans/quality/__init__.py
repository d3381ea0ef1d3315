"""Profiles and audits that identify quality issues in the raw data and measure their impact."""
