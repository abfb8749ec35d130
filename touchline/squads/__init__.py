"""Scoring, ownership and transfer advice for managers' squads."""
