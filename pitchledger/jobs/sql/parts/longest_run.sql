list_max(list_transform(string_split_regex($1, '$2'), lambda run: length(run)))
