"""Reusable table operators.

Each takes and returns lazy DataFrames and names no table of its own, so it
applies to any input with the right columns.
"""
from dugout.operators.components import connected_components

__all__ = [
    
    "connected_components",
    
    
    
]
