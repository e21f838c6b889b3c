SELECT codigo_ibge::BIGINT AS codigo_ibge, upper(trim(empresa_estacao)) AS prestadora, numero_estacao,
       upper(trim(geracao)) AS geracao, freq_tx_mhz, largura_mhz, potencia_w, azimute, latitude, longitude,
       data_licenciamento, endereco
FROM estacoes_smp
