"""Licence scans: which documents carry a known licence notice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.containment import ItemIndex, found_items

#: The GNU licences by SPDX identifier: name and version.
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
       "AGPL-3.0": ("Affero General", "3")}
#: The Creative Commons licences by SPDX identifier, without their version.
CREATIVE_COMMONS = {"CC-BY": "Attribution", "CC-BY-SA": "Attribution-ShareAlike", "CC-BY-NC": "Attribution-NonCommercial",
                    "CC-BY-ND": "Attribution-NoDerivatives", "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Well-known notices by SPDX identifier: short forms, standard headers, and passages that every copy of the full text has.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD", "under the BSD License"),
    ("BSD", "under a BSD-style license"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "under the Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "under CC0 1.0"),
    ("BSL-1.0", "Boost Software License Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    *((name, form.format(kind, version)) for name, (kind, version) in GNU.items() for form in (
        "This work is licensed under the GNU {} Public License, version {}.",
        "GNU {} Public License version {}",
        "GNU {} Public License v{}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; version {} of the License.")),
    *((f"{name}-{version}", form.format(short=name.replace("-", " ", 1), long=long, version=version))
      for name, long in CREATIVE_COMMONS.items() for version in ("3.0", "4.0") for form in (
          "Licensed under {short} {version}.", "{short} {version}",
          "This work is licensed under a Creative Commons {long} {version} International License.",
          "Creative Commons {long} {version}")),
]


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, words: int = 3, percent: int = 80,
                    rows: int = 1) -> DataFrame:
    """One row for each document and licence whose notice it carries.

    Returns ``doc_id``, ``license``, ``containment`` (the largest share of a
    notice's ``words``-word shingles found) and ``first_word`` (where it begins,
    in words).  A notice counts from ``percent`` on.  ``rows`` is the number of
    MinHashes in a band.  Null, empty and very short texts carry none; rows that
    share a ``doc_id`` count as one document; further columns are ignored.
    """
    names, templates = [n for n, _ in notices], [t for _, t in notices]
    found = found_items(docs, names, ItemIndex(templates, words, percent, rows, names), "string")
    return (found.groupBy("doc_id", F.col("item").alias("license"))
            .agg(F.max(F.col("n_shared") / F.col("n_shingles")).alias("containment"), F.min("first_word").alias("first_word")))
