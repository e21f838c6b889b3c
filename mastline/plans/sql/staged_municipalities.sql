SELECT codigo_municipio_completo::BIGINT AS cod_ibge, trim(nome_municipio) AS municipio, cod_uf::INT AS cod_uf,
       trim(uf) AS uf
FROM ibge_municipios
