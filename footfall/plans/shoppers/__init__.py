"""Shopper analytics: sessions, funnels, profiles and purchase attribution."""
