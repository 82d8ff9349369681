"""Catalog readers and writers: typed tables, raw CSV, indexed text, sky trees and updatable tables."""
