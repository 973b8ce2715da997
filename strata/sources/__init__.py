"""Sources: external files, bulk copy with quarantine, and seeds."""

__all__ = [
    
    
]
