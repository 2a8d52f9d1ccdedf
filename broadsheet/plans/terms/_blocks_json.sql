-- $contents as compact JSON. Merging a block into an empty object drops its null fields.
CAST(to_json([json_merge_patch('{}', to_json(b)) FOR b IN $contents]) AS VARCHAR)
