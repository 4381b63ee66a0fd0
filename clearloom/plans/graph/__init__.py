"""Domain entity graphs: table-to-triple mapping, storage, validation, querying and export."""
