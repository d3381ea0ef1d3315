"""Generic DataFrame operators, independent of the arrivals and climate domains.

Each returns exact results and keeps tasks balanced under heavy key skew.
"""
