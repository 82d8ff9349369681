"""DataFrame transformations on source catalogs.

A *catalog* has ``ra_deg`` and ``dec_deg`` columns. An *indexed* catalog has a ``pix`` column, the HEALPix NESTED
cell at order ``from_order`` (15 by default). A *cell set* has ``cell_order`` and ``cell`` columns.
"""
