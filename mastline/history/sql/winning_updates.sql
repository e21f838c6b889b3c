-- The update of each reading that was published last.
SELECT DISTINCT ON (mesdatper, codigo_ibge, prestadora, indicador) * FROM usable_updates
ORDER BY published_at DESC, update_id DESC
